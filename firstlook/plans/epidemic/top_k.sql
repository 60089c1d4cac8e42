WITH panel AS (
    SELECT iso_code, location, date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_days
)
SELECT row_number() OVER (ORDER BY total_cases DESC NULLS LAST, location) AS position, *
FROM panel
WHERE date = DATE '2020-07-20'
QUALIFY position <= 6
