SELECT room_type, count(*) AS n, count(*) / (SELECT count(*) FROM listings) AS share
FROM listings
WHERE room_type IS NOT NULL
GROUP BY room_type
