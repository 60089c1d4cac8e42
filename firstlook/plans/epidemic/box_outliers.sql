WITH judged AS (
    SELECT *, quantile_cont(new_deaths, 0.25) OVER () AS q1,
           quantile_cont(new_deaths, 0.75) OVER () AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM epidemic_days
    WHERE NOT isnan(new_deaths)
)
SELECT location, date, new_deaths, if(new_deaths < q1, 'low', 'high') AS side,
       if(new_deaths < q1, lower_fence, upper_fence) AS fence
FROM judged
WHERE new_deaths NOT BETWEEN lower_fence AND upper_fence
