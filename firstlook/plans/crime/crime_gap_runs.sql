WITH cells AS (
    SELECT area_id, column_name, value, make_date(vano, mes, 1) AS month,
           vano * 12 + mes AS month_no,
           min(month) FILTER (value IS NOT NULL) OVER series AS first_value_month,
           max(month) FILTER (value IS NOT NULL) OVER series AS last_value_month
    FROM crime_months
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (area_id, vano, mes))))
    WINDOW series AS (PARTITION BY area_id, column_name)
), gaps AS (
    SELECT *,
           month_no - row_number() OVER (PARTITION BY area_id, column_name ORDER BY month) AS run,
           CASE WHEN first_value_month IS NULL THEN 'never'
                WHEN month < first_value_month THEN 'leading'
                WHEN month > last_value_month THEN 'trailing'
                ELSE 'inner' END AS kind
    FROM cells
    WHERE value IS NULL
)
SELECT area_id, column_name, min(month) AS first_month, max(month) AS last_month,
       count(*) AS n_months, kind
FROM gaps
GROUP BY area_id, column_name, run, kind
