WITH sizes AS (
    SELECT 'listings' AS table_name, count(*) AS n_rows FROM listings
    UNION ALL SELECT 'crime_months', count(*) FROM crime_months
    UNION ALL SELECT 'epidemic_days', count(*) FROM epidemic_days
)
SELECT table_name, n_rows, count(*) AS n_columns
FROM sizes JOIN information_schema.columns USING (table_name)
GROUP BY ALL
