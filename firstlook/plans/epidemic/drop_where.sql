WITH panel AS (
    SELECT iso_code, location, date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_days
)
SELECT * FROM panel WHERE new_deaths >= 0 OR new_deaths IS NULL
