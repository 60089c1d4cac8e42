SELECT host_id, count(DISTINCT id) AS n_listings, count(*) AS n_rows,
       min(calculated_host_listings_count) AS stated_min,
       max(calculated_host_listings_count) AS stated_max,
       CASE WHEN stated_min IS NULL THEN 'unstated'
            WHEN stated_min <> stated_max THEN 'inconsistent'
            WHEN stated_max = n_listings THEN 'match'
            WHEN stated_max > n_listings THEN 'overstated'
            ELSE 'understated' END AS status
FROM listings
WHERE host_id IS NOT NULL
GROUP BY host_id
