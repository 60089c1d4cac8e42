SELECT row_number() OVER (ORDER BY area_id, vano, mes) - 1 AS row_label,
       area_id, vano, mes, hom_doloso
FROM crime_months
QUALIFY row_label IN (48, 293, 4099, 4120)
