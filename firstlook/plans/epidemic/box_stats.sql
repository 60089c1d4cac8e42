WITH deaths AS (
    SELECT location, if(isnan(new_deaths), NULL, new_deaths) AS x FROM epidemic_days
), boxes AS (
    SELECT location, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM deaths
    GROUP BY location
)
SELECT boxes.*, least(min(q1), min(x) FILTER (x >= lower_fence)) AS whisker_low,
       greatest(max(q3), max(x) FILTER (x <= upper_fence)) AS whisker_high,
       count(*) FILTER (x < lower_fence OR x > upper_fence) AS n_outliers
FROM boxes JOIN deaths USING (location)
GROUP BY ALL
