WITH gaps AS (
    SELECT column_name, ordinal_position, n_missing, n_rows, 2 * n_missing <= n_rows AS kept
    FROM (UNPIVOT (SELECT count(*) AS n_rows, count(*) - count(COLUMNS(*)) FROM crime_months)
          ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE n_missing)
    JOIN information_schema.columns USING (column_name)
    WHERE table_name = 'crime_months'
)
SELECT column_name, n_missing, n_missing / nullif(n_rows, 0) AS missing_share, kept,
       if(kept, count(*) FILTER (kept) OVER (ORDER BY ordinal_position) - 1, NULL) AS new_position
FROM gaps
