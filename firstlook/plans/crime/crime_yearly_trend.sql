-- Means are held in thousandths. A quotient that is exactly a half is exact as a double too.
WITH years AS (
    SELECT area_id, vano, count(*) AS n_months, coalesce(sum(hom_doloso), 0)::BIGINT AS homicides,
           avg(hom_doloso) AS monthly_mean,
           round_even(1000 * sum(roubo_veiculo) / count(roubo_veiculo), 0) AS robbed,
           round_even(1000 * sum(furto_veiculos) / count(furto_veiculos), 0) AS stolen,
           round_even(1000 * sum(recuperacao_veiculos) / count(recuperacao_veiculos), 0)
               AS recovered
    FROM crime_months
    GROUP BY area_id, vano
)
SELECT this.area_id, this.vano, this.n_months, this.homicides, this.monthly_mean,
       this.monthly_mean / nullif(earlier.monthly_mean, 0) AS vs_prior_year,
       round_even(10000 * this.recovered / nullif(this.robbed + this.stolen, 0), 0) / 100
           AS recovery_pct
FROM years AS this
LEFT JOIN years AS earlier ON earlier.area_id = this.area_id AND earlier.vano = this.vano - 1
