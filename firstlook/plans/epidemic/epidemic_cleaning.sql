WITH deaths AS (
    SELECT if(isnan(new_deaths), NULL, new_deaths) AS x,
           unnest(if(new_deaths < 0, ['before'], ['before', 'after'])) AS stage
    FROM epidemic_days
), boxes AS (
    SELECT stage, count(deaths.stage) AS n_rows, n_rows - count(x) AS n_missing,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3,
           q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence
    FROM (VALUES ('before'), ('after')) AS stages (stage) LEFT JOIN deaths USING (stage)
    GROUP BY stage
)
SELECT boxes.*, least(min(q1), min(x) FILTER (x >= lower_fence)) AS whisker_low,
       greatest(max(q3), max(x) FILTER (x <= upper_fence)) AS whisker_high,
       count(*) FILTER (x < lower_fence OR x > upper_fence) AS n_outliers
FROM boxes LEFT JOIN deaths USING (stage)
GROUP BY ALL
