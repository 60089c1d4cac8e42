WITH cells AS (
    SELECT column_name, x
    FROM listings UNPIVOT (x FOR column_name IN (price, reviews_per_month, latitude, longitude, id))
    WHERE NOT isnan(x)
), names AS (
    SELECT unnest(['price', 'reviews_per_month', 'latitude', 'longitude', 'id']) AS column_name
)
SELECT column_name, unnest([0, 0.01, 0.25, 0.5, 0.75, 0.99, 1]::DOUBLE[]) AS prob, count(x) AS n,
       unnest(quantile_cont(x, [0, 0.01, 0.25, 0.5, 0.75, 0.99, 1])) AS value
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
