SELECT 'room_count' AS chart, row_number() OVER (ORDER BY count(*) DESC, room_type) - 1 AS position,
       room_type AS label, count(*)::DOUBLE AS value
FROM listings
WHERE room_type IS NOT NULL
GROUP BY room_type
UNION ALL
SELECT 'borough_price', row_number() OVER (ORDER BY neighbourhood_group) - 1, neighbourhood_group,
       avg(price)
FROM listings
WHERE neighbourhood_group IS NOT NULL
GROUP BY neighbourhood_group
UNION ALL
SELECT 'top_deaths', row_number() OVER (ORDER BY total_deaths DESC, location) - 1 AS position,
       location, total_deaths
FROM epidemic_days
WHERE date = DATE '2020-07-20' AND location <> 'World' AND NOT isnan(total_deaths)
QUALIFY position < 5
