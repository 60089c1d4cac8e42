WITH panel AS (
    SELECT iso_code, location, date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_days
), rentals AS (
    SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude,
                      if(isnan(longitude), NULL, longitude) AS longitude,
                      if(isnan(reviews_per_month), NULL, reviews_per_month) AS reviews_per_month)
    FROM listings
), counts AS (
    SELECT 'listings' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM rentals
    UNION ALL BY NAME
    SELECT 'crime_months' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM crime_months
    UNION ALL BY NAME
    SELECT 'epidemic_days' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM panel
)
SELECT table_name, column_name, (ordinal_position - 1)::BIGINT AS position,
       replace(lower(data_type), 'varchar', 'string') AS data_type,
       n_rows, count(*) OVER (PARTITION BY table_name) AS n_columns,
       n_rows - n_present AS n_missing, 100 * n_missing / nullif(n_rows, 0) AS missing_pct,
       row_number() OVER (PARTITION BY table_name ORDER BY n_present, position) AS missing_rank
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, n_rows))
      INTO NAME column_name VALUE n_present)
JOIN information_schema.columns USING (table_name, column_name)
