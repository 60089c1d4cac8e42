WITH means AS (
    SELECT neighbourhood, sum(price)::DOUBLE / count(price) AS mean_price,
           count(price) AS n_priced, count(*) AS n_rows
    FROM listings
    WHERE neighbourhood IS NOT NULL
    GROUP BY neighbourhood
    HAVING count(price) > 0
)
SELECT row_number() OVER (ORDER BY mean_price DESC, neighbourhood) AS position, *
FROM means
QUALIFY position <= 10
