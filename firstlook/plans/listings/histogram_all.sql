WITH cells AS (
    SELECT column_name, x
    FROM listings UNPIVOT (x FOR column_name IN (COLUMNS(
        * EXCLUDE (name, host_name, neighbourhood_group, neighbourhood, room_type, last_review))))
    WHERE NOT isnan(x)
), ranges AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS a,
           max(x) + if(min(x) = max(x), 0.5, 0) AS b, unnest(range(15)) AS bin
    FROM cells
    GROUP BY column_name
), bins AS (
    SELECT column_name, bin, a + bin * ((b - a) / 15) AS lo,
           if(bin = 14, b, a + (bin + 1) * ((b - a) / 15)) AS hi
    FROM ranges
)
SELECT column_name, bin, lo, hi, count(*) FILTER (x >= lo AND (x < hi OR bin = 14)) AS n
FROM bins JOIN cells USING (column_name)
GROUP BY ALL
