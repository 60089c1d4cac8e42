WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM listings UNPIVOT (value FOR column_name IN (room_type, neighbourhood, neighbourhood_group))
    GROUP BY column_name, value
)
SELECT *, first(value) OVER spellings AS usual, first(n) OVER spellings AS n_usual
FROM counts
WINDOW spellings AS (PARTITION BY column_name, lower(trim(value, ' ')) ORDER BY n DESC, value)
QUALIFY value <> usual
