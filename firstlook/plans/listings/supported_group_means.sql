WITH ranked AS (
    SELECT neighbourhood, sum(price)::DOUBLE / count(*) AS mean_price, count(*) AS n_listings,
           row_number() OVER (ORDER BY mean_price DESC, neighbourhood) AS overall_position
    FROM (SELECT DISTINCT id, neighbourhood, price FROM listings)
    WHERE neighbourhood IS NOT NULL AND price IS NOT NULL
    GROUP BY neighbourhood
)
SELECT row_number() OVER (ORDER BY overall_position) AS position, *
FROM ranked
WHERE n_listings >= 10
QUALIFY position <= 10
