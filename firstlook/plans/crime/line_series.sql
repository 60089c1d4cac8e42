SELECT area_id, row_number() OVER (PARTITION BY area_id ORDER BY vano, mes) - 1 AS position,
       vano, mes, roubo_em_coletivo AS value
FROM crime_months
