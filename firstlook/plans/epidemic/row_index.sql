WITH panel AS (
    SELECT iso_code, location, date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_days
)
SELECT location, date, row_label, row_number() OVER (ORDER BY row_label) - 1 AS reset_label
FROM (SELECT *, row_number() OVER (ORDER BY location, date) - 1 AS row_label FROM panel)
WHERE new_deaths >= 0 OR new_deaths IS NULL
