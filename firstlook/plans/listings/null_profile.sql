WITH counts AS (
    SELECT count(*) AS n_rows, count(*) - count(COLUMNS(*))
    FROM (SELECT * REPLACE (
              if(isnan(latitude), NULL, latitude) AS latitude,
              if(isnan(longitude), NULL, longitude) AS longitude,
              if(isnan(reviews_per_month), NULL, reviews_per_month) AS reviews_per_month)
          FROM listings)
)
SELECT row_number() OVER (ORDER BY n_missing DESC, ordinal_position) AS missing_rank,
       column_name, n_missing,
       n_missing / nullif(n_rows, 0) AS missing_share,
       100 * n_missing / nullif(n_rows, 0) AS missing_pct
FROM information_schema.columns
JOIN (UNPIVOT counts ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE n_missing)
    USING (column_name)
WHERE table_name = 'listings'
