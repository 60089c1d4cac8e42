WITH panel AS (
    SELECT iso_code, location, date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_days
)
SELECT date, measure, any_value(value) FILTER (location = 'World') AS stated,
       coalesce(sum(value) FILTER (location <> 'World'), 0) AS summed,
       count(value) FILTER (location <> 'World') AS n_reporting, stated - summed AS difference
FROM panel UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('total_|new_')))
GROUP BY date, measure
