SELECT row_number() OVER (ORDER BY id) - 1 AS position,
       * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude,
                  if(isnan(longitude), NULL, longitude) AS longitude,
                  if(isnan(reviews_per_month), NULL, reviews_per_month) AS reviews_per_month)
FROM listings
QUALIFY position < 5
