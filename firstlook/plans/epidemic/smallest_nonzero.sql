WITH panel AS (
    SELECT iso_code, location, date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_days
)
SELECT location, measure, date, value
FROM panel UNPIVOT INCLUDE NULLS (value FOR measure IN (new_cases, new_deaths))
WHERE value IS DISTINCT FROM 0
QUALIFY row_number() OVER (PARTITION BY location, measure ORDER BY value NULLS LAST, date) = 1
