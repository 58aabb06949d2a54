SELECT avg(minimum_nights) AS mean_minimum_nights FROM dim_listings
