SELECT room_type, count(*) AS listings FROM silver_listings
WHERE room_type IS NOT NULL AND room_type NOT IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room')
GROUP BY room_type
