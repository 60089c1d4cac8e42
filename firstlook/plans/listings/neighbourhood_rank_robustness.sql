WITH prices AS (
    SELECT neighbourhood, price,
           quantile_cont(price, 0.25) OVER (PARTITION BY neighbourhood) AS q1,
           quantile_cont(price, 0.75) OVER (PARTITION BY neighbourhood) AS q3,
           if(price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1), price, NULL) AS inside
    FROM listings
    WHERE neighbourhood IS NOT NULL AND price IS NOT NULL
), figures AS (
    SELECT neighbourhood, count(*) AS n, sum(price)::DOUBLE / count(*) AS mean_price,
           quantile_cont(price, 0.5) AS median_price,
           sum(inside)::DOUBLE / count(inside) AS fenced_mean
    FROM prices
    GROUP BY neighbourhood
)
SELECT *, rank() OVER (ORDER BY mean_price DESC) AS mean_rank,
       rank() OVER (ORDER BY median_price DESC) AS median_rank,
       rank() OVER (ORDER BY fenced_mean DESC) AS fenced_rank
FROM figures
