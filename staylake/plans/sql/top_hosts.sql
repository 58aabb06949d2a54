SELECT CAST(row_number() OVER (ORDER BY total_listings DESC, host_id) AS INTEGER) AS rank, host_id, host_name,
       total_listings, round_even(avg_price, 0) AS avg_price, total_reviews, is_superhost
FROM dim_hosts WHERE total_listings > 0
ORDER BY total_listings DESC, host_id LIMIT 10
