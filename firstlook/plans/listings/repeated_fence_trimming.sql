-- Each step holds a neighbourhood's remaining prices as a list, until a step removes nothing.
WITH RECURSIVE steps AS (
    SELECT neighbourhood, 0::BIGINT AS rounds, count(*) AS n_before, list(price) AS prices
    FROM listings
    WHERE neighbourhood IS NOT NULL AND price IS NOT NULL
    GROUP BY neighbourhood
    UNION ALL
    SELECT neighbourhood, rounds + 1, n_before, list(price) FILTER (is_inside)
    FROM (
        SELECT *, quantile_cont(price, 0.25) OVER (PARTITION BY neighbourhood) AS q1,
               quantile_cont(price, 0.75) OVER (PARTITION BY neighbourhood) AS q3,
               price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_inside
        FROM (SELECT * EXCLUDE prices, unnest(prices) AS price FROM steps)
    )
    GROUP BY neighbourhood, rounds, n_before
    HAVING NOT bool_and(is_inside)
)
SELECT neighbourhood, rounds, n_before, len(prices) AS n_kept, list_min(prices) AS min_price,
       list_max(prices) AS max_price, list_avg(prices) AS mean_price
FROM steps
QUALIFY rounds = max(rounds) OVER (PARTITION BY neighbourhood)
