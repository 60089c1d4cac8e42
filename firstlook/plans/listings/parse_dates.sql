SELECT id, strptime(last_review, '%Y-%m-%d')::DATE AS last_review FROM listings
