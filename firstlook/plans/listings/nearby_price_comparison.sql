WITH candidates AS (
    SELECT DISTINCT id, room_type, price, longitude AS x, latitude AS y
    FROM listings
    WHERE room_type IS NOT NULL AND price IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
), pairs AS NOT MATERIALIZED (
    SELECT own.id, other.id AS other_id, other.price,
           (other.x - own.x) * (other.x - own.x) + (other.y - own.y) * (other.y - own.y) AS squared
    FROM candidates AS own JOIN candidates AS other
        ON own.room_type = other.room_type AND own.id <> other.id
), reach AS (
    SELECT id, min(squared, 10)[-1] AS farthest FROM pairs GROUP BY id
), neighbours AS (
    SELECT pairs.* FROM pairs JOIN reach USING (id) WHERE squared <= farthest
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY squared, other_id) <= 10
), figures AS (
    SELECT id, count(*) AS n, first(other_id ORDER BY squared, other_id) AS nearest_id,
           sqrt(max(squared)) AS radius, median(price::DOUBLE) AS local_median
    FROM neighbours GROUP BY id
)
SELECT id, room_type, price, coalesce(n, 0) AS n_neighbours, nearest_id, radius, local_median,
       price / nullif(local_median, 0) AS price_ratio
FROM candidates LEFT JOIN figures USING (id)
