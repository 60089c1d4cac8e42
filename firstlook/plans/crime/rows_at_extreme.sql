SELECT area_id, 'min' AS extreme, vano, mes, hom_doloso
FROM crime_months
QUALIFY hom_doloso = min(hom_doloso) OVER (PARTITION BY area_id)
UNION ALL
SELECT area_id, 'max', vano, mes, hom_doloso
FROM crime_months
QUALIFY hom_doloso = max(hom_doloso) OVER (PARTITION BY area_id)
