WITH rentals AS (
    SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude,
                      if(isnan(longitude), NULL, longitude) AS longitude,
                      if(isnan(reviews_per_month), NULL, reviews_per_month) AS reviews_per_month)
    FROM listings
), flags AS (
    SELECT 'listings' AS table_name, list_value(*COLUMNS(*)) AS is_missing
    FROM (SELECT COLUMNS(*) IS NULL FROM rentals)
    UNION ALL
    SELECT 'crime_months', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*) IS NULL FROM crime_months)
), headers AS (
    SELECT table_name, list(column_name ORDER BY ordinal_position) AS header
    FROM information_schema.columns
    GROUP BY table_name
), patterns AS (
    SELECT table_name, list_where(header, is_missing) AS missing, n_rows
    FROM (SELECT *, count(*) AS n_rows FROM flags GROUP BY ALL) JOIN headers USING (table_name)
)
SELECT table_name, coalesce(array_to_string(missing, ','), '') AS pattern,
       len(missing) AS n_columns, n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY table_name) AS share
FROM patterns
