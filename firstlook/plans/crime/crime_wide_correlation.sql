WITH names AS (
    SELECT column_name AS name, ordinal_position AS place
    FROM information_schema.columns
    WHERE table_name = 'crime_months' AND column_name NOT IN ('area_id', 'vano', 'mes')
), grid AS (
    SELECT x.name AS col_x, y.name AS col_y FROM names AS x JOIN names AS y ON x.place < y.place
), cells AS (
    UNPIVOT crime_months ON COLUMNS(* EXCLUDE (area_id, vano, mes))
), found AS (
    SELECT x.name AS col_x, y.name AS col_y, count(*) AS n,
           if(min(x.value) < max(x.value) AND min(y.value) < max(y.value),
              corr(x.value, y.value), NULL) AS r
    FROM cells AS x JOIN cells AS y USING (area_id, vano, mes)
    GROUP BY ALL
)
SELECT col_x, col_y, coalesce(n, 0) AS n, r FROM grid LEFT JOIN found USING (col_x, col_y)
