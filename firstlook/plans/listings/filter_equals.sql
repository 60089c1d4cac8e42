SELECT id, name, host_id, room_type, price, minimum_nights
FROM listings
WHERE neighbourhood = 'Quillmere'
