WITH names AS (
    SELECT ['price', 'minimum_nights', 'number_of_reviews', 'reviews_per_month',
            'calculated_host_listings_count', 'availability_365'] AS names
), grid AS (
    SELECT col_x, unnest(names) AS col_y FROM (SELECT unnest(names) AS col_x, names FROM names)
), cells AS MATERIALIZED (
    SELECT *
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS('price|nights|reviews|count|365')
          FROM listings)
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE row_no)))
    WHERE NOT isnan(value)
), found AS (
    SELECT x.name AS col_x, y.name AS col_y, count(*) AS n,
           if(min(x.value) < max(x.value) AND min(y.value) < max(y.value),
              corr(x.value, y.value), NULL) AS r
    FROM cells AS x JOIN cells AS y USING (row_no)
    GROUP BY ALL
)
SELECT col_x, col_y, coalesce(n, 0) AS n, r FROM grid LEFT JOIN found USING (col_x, col_y)
