WITH panel AS (
    SELECT iso_code, location, date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_days
)
SELECT location, date, series,
       row_number() OVER (PARTITION BY location, series ORDER BY date) - 1 AS position, value
FROM panel UNPIVOT INCLUDE NULLS (value FOR series IN (new_cases, total_deaths))
