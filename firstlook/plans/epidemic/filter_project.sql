WITH panel AS (
    SELECT iso_code, location, date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_days
)
SELECT iso_code, location, total_cases, new_cases
FROM panel
WHERE date = DATE '2020-07-20' AND location = 'World'
