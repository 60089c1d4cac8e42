WITH panel AS (
    SELECT iso_code, location, date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_days
)
SELECT location, date, row_number() OVER (PARTITION BY location ORDER BY date) - 1 AS position,
       total_cases, log10(if(total_cases > 0, total_cases, NULL)) AS log_cases,
       total_deaths, log10(if(total_deaths > 0, total_deaths, NULL)) AS log_deaths
FROM panel
