WITH grid AS (
    SELECT cell // 5 AS row_pos, cell % 5 AS col_pos,
           ['hom_por_interv_policial', 'hom_culposo', 'hom_doloso', 'mes', 'vano'] AS names,
           names[row_pos + 1] AS row_name, names[col_pos + 1] AS col_name
    FROM range(25) AS cells (cell)
), cells AS MATERIALIZED (
    UNPIVOT (SELECT row_number() OVER () AS row_no, COLUMNS('^hom_'), mes, vano FROM crime_months)
    ON COLUMNS(* EXCLUDE row_no)
), found AS (
    SELECT x.name AS row_name, y.name AS col_name, count(*) AS n,
           if(min(x.value) < max(x.value) AND min(y.value) < max(y.value),
              corr(x.value, y.value), NULL) AS r
    FROM cells AS x JOIN cells AS y USING (row_no)
    GROUP BY ALL
)
SELECT row_pos, col_pos, row_name, col_name, coalesce(n, 0) AS n, r, round_even(r, 2) AS annotation
FROM grid LEFT JOIN found USING (row_name, col_name)
