SELECT unnest(['hom_doloso', 'roubo_veiculo', 'furto_veiculos', 'recuperacao_veiculos'])
           AS column_name,
       unnest([min(hom_doloso), min(roubo_veiculo), min(furto_veiculos), min(recuperacao_veiculos)])
           AS min_value,
       unnest([max(hom_doloso), max(roubo_veiculo), max(furto_veiculos), max(recuperacao_veiculos)])
           AS max_value
FROM crime_months
