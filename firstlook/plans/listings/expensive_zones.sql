-- Every cell that could name a zone spreads to all the cells it can reach; the least name wins.
WITH RECURSIVE used AS (
    SELECT floor(longitude * 200)::BIGINT AS x, floor(latitude * 200)::BIGINT AS y, price
    FROM listings
    WHERE NOT isnan(longitude) AND NOT isnan(latitude) AND price IS NOT NULL
), dear AS MATERIALIZED (
    SELECT x, y, count(*) AS n_rows, sum(price) AS total
    FROM used
    GROUP BY x, y
    HAVING sum(price) * (SELECT count(*) FROM used) > count(*) * (SELECT sum(price) FROM used)
), sides AS MATERIALIZED (
    SELECT x, y, unnest([x - 1, x + 1, x, x]) AS from_x, unnest([y, y, y - 1, y + 1]) AS from_y
    FROM dear
), reached AS (
    SELECT x, y, x AS zone_x, y AS zone_y
    FROM dear
    WHERE (x - 1, y) NOT IN (SELECT x, y FROM dear) AND (x, y - 1) NOT IN (SELECT x, y FROM dear)
    UNION
    SELECT sides.x, sides.y, zone_x, zone_y
    FROM reached JOIN sides ON from_x = reached.x AND from_y = reached.y
), named AS (
    SELECT * FROM reached QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY zone_x, zone_y) = 1
)
SELECT zone_x, zone_y, count(*) AS n_cells, sum(n_rows)::BIGINT AS n_rows,
       sum(total) / sum(n_rows) AS mean_price
FROM named JOIN dear USING (x, y)
GROUP BY zone_x, zone_y
