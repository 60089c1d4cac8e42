WITH counts AS (
    SELECT count(COLUMNS(*))
    FROM (SELECT * REPLACE (
              if(isnan(latitude), NULL, latitude) AS latitude,
              if(isnan(longitude), NULL, longitude) AS longitude,
              if(isnan(reviews_per_month), NULL, reviews_per_month) AS reviews_per_month)
          FROM listings)
)
SELECT (ordinal_position - 1)::BIGINT AS position, column_name,
       replace(lower(data_type), 'varchar', 'string') AS data_type, n_present
FROM information_schema.columns
JOIN (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE n_present) USING (column_name)
WHERE table_name = 'listings'
