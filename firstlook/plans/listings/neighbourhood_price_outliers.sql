WITH compared AS (
    SELECT *, count(*) OVER peers AS n_peers,
           quantile_cont(price, 0.25) OVER peers AS q1, quantile_cont(price, 0.75) OVER peers AS q3
    FROM (SELECT DISTINCT id, neighbourhood, room_type, price FROM listings)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW peers AS (PARTITION BY neighbourhood, room_type)
)
SELECT * EXCLUDE (q1, q3), q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM compared
WHERE price NOT BETWEEN lower_fence AND upper_fence
