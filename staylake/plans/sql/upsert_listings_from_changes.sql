SELECT * FROM merged_listings
