-- Means are held in thousandths. A quotient that is exactly a half is exact as a double too.
WITH means AS (
    SELECT round_even(1000 * sum(roubo_veiculo) / count(roubo_veiculo), 0) AS robbed,
           round_even(1000 * sum(furto_veiculos) / count(furto_veiculos), 0) AS stolen,
           round_even(1000 * sum(recuperacao_veiculos) / count(recuperacao_veiculos), 0)
               AS recovered
    FROM crime_months
)
SELECT robbed / 1000 AS mean_robbed, stolen / 1000 AS mean_stolen,
       recovered / 1000 AS mean_recovered,
       round_even(10000 * recovered / nullif(robbed + stolen, 0), 0) / 100 AS recovery_pct
FROM means
