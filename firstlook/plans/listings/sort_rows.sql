SELECT 'asc' AS direction, row_number() OVER (ORDER BY price NULLS LAST, id) - 1 AS position,
       id, price
FROM listings
UNION ALL
SELECT 'desc', row_number() OVER (ORDER BY price DESC NULLS LAST, id) - 1, id, price
FROM listings
