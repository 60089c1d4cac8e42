SELECT id, price, minimum_nights, number_of_reviews,
       if(isnan(reviews_per_month), NULL, reviews_per_month) AS reviews_per_month,
       calculated_host_listings_count, availability_365
FROM listings
