SELECT neighbourhood, room_type, count(*) AS n_listings, count(price) AS n_priced,
       avg(price) AS mean_price, max(price) AS max_price
FROM (SELECT DISTINCT id, neighbourhood, room_type, price FROM listings)
WHERE neighbourhood IS NOT NULL AND room_type IS NOT NULL
GROUP BY neighbourhood, room_type
