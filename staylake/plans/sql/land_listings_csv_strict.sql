SELECT id, nullif(listing_url, '') AS listing_url, nullif(name, '') AS name, nullif(room_type, '') AS room_type,
       minimum_nights, host_id, nullif(price, '') AS price, created_at, updated_at
FROM raw_listings
