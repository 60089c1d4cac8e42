WITH figures AS (
    SELECT id, neighbourhood_group, neighbourhood, name, room_type, price,
           (sum(price) OVER place)::DOUBLE / count(price) OVER place AS mean_price,
           count(*) OVER place AS n_listings
    FROM (SELECT DISTINCT * FROM listings)
    WHERE neighbourhood_group IS NOT NULL AND neighbourhood IS NOT NULL
    WINDOW place AS (PARTITION BY neighbourhood_group, neighbourhood)
)
SELECT * FROM figures QUALIFY mean_price = max(mean_price) OVER (PARTITION BY neighbourhood_group)
