WITH copies AS (
    SELECT id, neighbourhood_group, neighbourhood, room_type, price, count(*) AS n_copies
    FROM listings GROUP BY ALL
), cells AS (
    SELECT id, unnest([1, 2, 3]) AS place,
           unnest([neighbourhood_group, neighbourhood, room_type]) AS stored
    FROM copies
), spellings AS (
    SELECT place, trim(stored, ' ') AS spelling, count(*) AS n
    FROM cells WHERE trim(stored, ' ') NOT IN ('', 'NA', 'N/A', 'NaN', 'null') GROUP BY ALL
), usual AS (
    SELECT place, spelling,
           first(spelling) OVER (PARTITION BY place, lower(spelling) ORDER BY n DESC, spelling) AS clean
    FROM spellings
), cleaned AS (
    SELECT id, list(clean ORDER BY cells.place) AS texts,
           bool_or(clean IS DISTINCT FROM stored) AS is_repaired
    FROM cells LEFT JOIN usual ON cells.place = usual.place AND trim(stored, ' ') = spelling
    GROUP BY id
)
SELECT id, texts[1] AS neighbourhood_group, texts[2] AS neighbourhood, texts[3] AS room_type,
       price, n_copies,
       CASE WHEN price <= 0 THEN 'rejected' WHEN is_repaired THEN 'repaired' ELSE 'kept' END AS status
FROM copies JOIN cleaned USING (id)
