SELECT area_id, vano, mes, roubo_veiculo + furto_veiculos AS taken,
       taken - recuperacao_veiculos AS unrecovered,
       100 * recuperacao_veiculos / nullif(taken, 0) AS recovery_pct
FROM crime_months
