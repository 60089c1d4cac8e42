WITH grid AS (
    SELECT column_name, unnest(range(1, 13)) AS mes
    FROM information_schema.columns
    WHERE table_name = 'crime_months' AND column_name NOT IN ('area_id', 'vano', 'mes')
), complete AS (
    SELECT *
    FROM (UNPIVOT crime_months ON COLUMNS(* EXCLUDE (area_id, vano, mes))
          INTO NAME column_name VALUE value)
    QUALIFY count(*) OVER (PARTITION BY area_id, vano, column_name) = 12
), totals AS (
    SELECT column_name, mes, count(value) AS n_years, coalesce(sum(value), 0)::BIGINT AS total
    FROM grid LEFT JOIN complete USING (column_name, mes)
    GROUP BY column_name, mes
)
SELECT *, 100 * total / nullif(sum(total) OVER (PARTITION BY column_name), 0) AS pct FROM totals
