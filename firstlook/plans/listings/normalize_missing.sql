WITH words AS (SELECT unnest(['', 'NA', 'N/A', 'NaN', 'null']))
SELECT * REPLACE (
    if(name IN (FROM words), NULL, name) AS name,
    if(host_name IN (FROM words), NULL, host_name) AS host_name,
    if(neighbourhood_group IN (FROM words), NULL, neighbourhood_group) AS neighbourhood_group,
    if(neighbourhood IN (FROM words), NULL, neighbourhood) AS neighbourhood,
    if(room_type IN (FROM words), NULL, room_type) AS room_type,
    if(last_review IN (FROM words), NULL, last_review) AS last_review,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude,
    if(isnan(reviews_per_month), NULL, reviews_per_month) AS reviews_per_month
)
FROM listings
