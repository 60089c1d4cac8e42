WITH panel AS (
    SELECT iso_code, location, date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_days
)
SELECT location, date, new_cases, new_deaths FROM panel WHERE new_deaths IS DISTINCT FROM 0
