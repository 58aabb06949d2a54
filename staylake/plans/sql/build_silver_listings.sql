SELECT * FROM silver_listings
