WITH panel AS (
    SELECT iso_code, location, date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_days
)
SELECT location, count(*) AS n_days, min(date) FILTER (new_cases > 0) AS first_case_date,
       min(date) FILTER (new_deaths > 0) AS first_death_date,
       first_death_date - first_case_date AS lag_days
FROM panel
GROUP BY location
