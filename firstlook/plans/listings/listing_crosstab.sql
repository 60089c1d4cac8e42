WITH groups AS (
    SELECT 'cell' AS level, neighbourhood_group, room_type, count(*) AS n_rows, avg(price) AS mean_price
    FROM listings WHERE neighbourhood_group IS NOT NULL AND room_type IS NOT NULL GROUP BY 2, 3
    UNION ALL
    SELECT 'borough', neighbourhood_group, NULL, count(*), avg(price)
    FROM listings WHERE neighbourhood_group IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'room', NULL, room_type, count(*), avg(price)
    FROM listings WHERE room_type IS NOT NULL GROUP BY 3
    UNION ALL
    SELECT 'all', NULL, NULL, count(*), avg(price) FROM listings HAVING count(*) > 0
)
SELECT level,
    row_number() OVER (PARTITION BY level ORDER BY neighbourhood_group, room_type) AS key_position,
    row_number() OVER (PARTITION BY level ORDER BY n_rows DESC, neighbourhood_group, room_type)
        AS share_position,
    neighbourhood_group, room_type, n_rows,
    n_rows / (SELECT count(*) FROM listings) AS share,
    mean_price
FROM groups
