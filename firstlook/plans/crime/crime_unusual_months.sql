WITH RECURSIVE sweeps AS (
    SELECT area_id, vano, mes, hom_doloso, hom_doloso::DOUBLE AS residual, 0 AS sweep
    FROM crime_months
    WHERE hom_doloso IS NOT NULL
    UNION ALL
    SELECT area_id, vano, mes, hom_doloso, rest - median(rest) OVER (PARTITION BY area_id, mes),
           sweep + 1
    FROM (SELECT *, residual - median(residual) OVER (PARTITION BY area_id, vano) AS rest
          FROM sweeps
          WHERE sweep < 10)
)
SELECT area_id, vano, mes, hom_doloso, hom_doloso - residual AS expected, residual
FROM sweeps
WHERE sweep = 10
