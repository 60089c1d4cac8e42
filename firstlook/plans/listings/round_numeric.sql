-- Going through text gives each double's shortest decimal form, which decimals then hold exactly.
WITH exact AS (
    SELECT DISTINCT id, price,
           try_cast(COLUMNS('latitude|longitude|reviews_per_month')::VARCHAR AS DECIMAL(30, 20))
    FROM listings
)
SELECT id,
       round_even((latitude * 1000)::VARCHAR::DOUBLE, 0) / 1000 AS latitude,
       round_even((longitude * 100)::VARCHAR::DOUBLE, 0) / 100 AS longitude,
       round_even((reviews_per_month * 10)::VARCHAR::DOUBLE, 0) / 10 AS reviews_per_month,
       price
FROM exact
