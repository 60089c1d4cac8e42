SELECT area_id, vano, mes, hom_doloso,
       coalesce(sum(hom_doloso) OVER (PARTITION BY area_id, vano), 0)::BIGINT AS year_total,
       round_even(10000 * coalesce(hom_doloso, 0) / nullif(year_total, 0), 0) / 100 AS pct
FROM crime_months
