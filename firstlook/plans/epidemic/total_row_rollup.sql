WITH panel AS (
    SELECT iso_code, location, date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_days
), details AS (
    SELECT * FROM panel WHERE location <> 'World'
)
SELECT location, date, false AS is_total, COLUMNS('total_|new_') FROM details
UNION ALL
SELECT 'World', date, true, coalesce(sum(COLUMNS('total_|new_')), 0) FROM details GROUP BY date
