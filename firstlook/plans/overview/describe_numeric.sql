WITH numbers AS (
    SELECT 'listings' AS table_name,
           * EXCLUDE (name, host_name, neighbourhood_group, neighbourhood, room_type, last_review)
    FROM listings
    UNION ALL BY NAME
    SELECT 'crime_months' AS table_name, * FROM crime_months
    UNION ALL BY NAME
    SELECT 'epidemic_days' AS table_name, COLUMNS('total_|new_') FROM epidemic_days
), cells AS (
    -- The spread of large ids is only accurate when it is taken from their differences.
    SELECT *, x - min(x) OVER (PARTITION BY table_name, column_name) AS above_least
    FROM numbers UNPIVOT (x FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    WHERE NOT isnan(x)
)
SELECT table_name, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(above_least) AS std,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('listings', 'crime_months', 'epidemic_days')
  AND data_type IN ('BIGINT', 'DOUBLE')
GROUP BY table_name, column_name
