SELECT area_id, vano, mes, column_name, value IS NULL AS was_missing,
       coalesce(value, avg(value) OVER (PARTITION BY column_name)) AS mean_filled,
       coalesce(value, quantile_cont(value, 0.5) OVER (PARTITION BY column_name)) AS median_filled
FROM crime_months
UNPIVOT INCLUDE NULLS
    (value FOR column_name IN (roubo_veiculo, furto_veiculos, recuperacao_veiculos))
