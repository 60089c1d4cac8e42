SELECT 'price' AS column_name, count(price) AS n, avg(price) AS mean FROM listings
UNION ALL
SELECT 'minimum_nights', count(minimum_nights), avg(minimum_nights) FROM listings
