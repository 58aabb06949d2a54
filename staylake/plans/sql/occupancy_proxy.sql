SELECT coalesce(100.0 * avg(CASE WHEN number_of_reviews >= 10 THEN 1 ELSE 0 END), 0.0) AS occupancy_pct
FROM dim_listings
