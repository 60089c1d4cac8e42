WITH panel AS (
    SELECT iso_code, location, date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_days
)
SELECT row_number() OVER (ORDER BY total_deaths DESC NULLS LAST, location) - 1 AS position,
       location, total_deaths
FROM panel
WHERE date = DATE '2020-07-20'
QUALIFY position BETWEEN 1 AND 5
