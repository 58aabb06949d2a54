SELECT listing_id, 'listing_id' AS column_name FROM silver_listings WHERE listing_id IS NULL
UNION ALL SELECT listing_id, 'host_id' FROM silver_listings WHERE host_id IS NULL
UNION ALL SELECT listing_id, 'room_type' FROM silver_listings WHERE room_type IS NULL
UNION ALL SELECT listing_id, 'price' FROM silver_listings WHERE price IS NULL
UNION ALL SELECT listing_id, 'minimum_nights' FROM silver_listings WHERE minimum_nights IS NULL
