SELECT DISTINCT room_type FROM dim_listings WHERE room_type IS NOT NULL ORDER BY room_type
