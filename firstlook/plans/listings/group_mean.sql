SELECT neighbourhood, count(*) AS n_rows, avg(price) AS mean_price,
       avg(minimum_nights) AS mean_minimum_nights,
       avg(if(isnan(reviews_per_month), NULL, reviews_per_month)) AS mean_reviews_per_month
FROM listings
WHERE neighbourhood IS NOT NULL
GROUP BY neighbourhood
