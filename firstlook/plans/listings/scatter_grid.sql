WITH points AS (
    SELECT longitude AS x, latitude AS y, price,
           if(min(x) OVER () = max(x) OVER (), 0.5, 0) AS x_pad,
           if(min(y) OVER () = max(y) OVER (), 0.5, 0) AS y_pad,
           min(x) OVER () - x_pad AS x_from, (max(x) OVER () + x_pad - x_from) / 100 AS x_width,
           min(y) OVER () - y_pad AS y_from, (max(y) OVER () + y_pad - y_from) / 100 AS y_width
    FROM listings
    WHERE NOT isnan(longitude) AND NOT isnan(latitude)
), binned AS (
    SELECT *, len([i FOR i IN range(1, 100) IF x >= x_from + i * x_width]) AS x_bin,
           len([i FOR i IN range(1, 100) IF y >= y_from + i * y_width]) AS y_bin
    FROM points
)
SELECT x_bin, y_bin, x_from + x_bin * x_width AS x_lo, y_from + y_bin * y_width AS y_lo,
       count(*) AS n, avg(price) AS mean_price
FROM binned
GROUP BY ALL
