WITH panel AS (
    SELECT iso_code, location, date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_days
), ranked AS (
    SELECT date, measure,
           row_number() OVER (PARTITION BY date, measure ORDER BY value DESC, location) AS position,
           location, value
    FROM panel UNPIVOT (value FOR measure IN (total_cases, total_deaths))
    WHERE location <> 'World'
), day_before AS (
    SELECT date + 1 AS date, measure, location, position AS previous_position FROM ranked
)
SELECT * FROM ranked LEFT JOIN day_before USING (date, measure, location) WHERE position <= 5
