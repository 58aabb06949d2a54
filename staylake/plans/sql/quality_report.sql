-- The 33 declared checks, one row each.
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM (
SELECT 'bronze_hosts' AS table_name, 'id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM bronze_hosts
UNION ALL SELECT 'bronze_hosts', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM bronze_hosts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'bronze_listings' AS table_name, 'id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM bronze_listings
UNION ALL SELECT 'bronze_listings', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM bronze_listings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'bronze_reviews' AS table_name, 'listing_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE listing_id IS NULL) AS failures FROM bronze_reviews
UNION ALL SELECT 'bronze_full_moon_dates' AS table_name, 'full_moon_date' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE full_moon_date IS NULL) AS failures FROM bronze_full_moon_dates
UNION ALL SELECT 'bronze_full_moon_dates', 'full_moon_date', 'unique', (SELECT count(*) FROM (SELECT full_moon_date FROM bronze_full_moon_dates WHERE full_moon_date IS NOT NULL GROUP BY full_moon_date HAVING count(*) > 1))
UNION ALL SELECT 'silver_hosts' AS table_name, 'host_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE host_id IS NULL) AS failures FROM silver_hosts
UNION ALL SELECT 'silver_hosts' AS table_name, 'host_name' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE host_name IS NULL) AS failures FROM silver_hosts
UNION ALL SELECT 'silver_hosts', 'host_id', 'unique', (SELECT count(*) FROM (SELECT host_id FROM silver_hosts WHERE host_id IS NOT NULL GROUP BY host_id HAVING count(*) > 1))
UNION ALL SELECT 'silver_listings' AS table_name, 'listing_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE listing_id IS NULL) AS failures FROM silver_listings
UNION ALL SELECT 'silver_listings' AS table_name, 'host_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE host_id IS NULL) AS failures FROM silver_listings
UNION ALL SELECT 'silver_listings' AS table_name, 'room_type' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE room_type IS NULL) AS failures FROM silver_listings
UNION ALL SELECT 'silver_listings' AS table_name, 'price' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE price IS NULL) AS failures FROM silver_listings
UNION ALL SELECT 'silver_listings' AS table_name, 'minimum_nights' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE minimum_nights IS NULL) AS failures FROM silver_listings
UNION ALL SELECT 'silver_listings', 'listing_id', 'unique', (SELECT count(*) FROM (SELECT listing_id FROM silver_listings WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) > 1))
UNION ALL SELECT 'silver_listings', 'room_type', 'accepted_values', (SELECT count(DISTINCT room_type) FROM silver_listings WHERE room_type IS NOT NULL AND room_type NOT IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room'))
UNION ALL SELECT 'silver_reviews' AS table_name, 'listing_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE listing_id IS NULL) AS failures FROM silver_reviews
UNION ALL SELECT 'silver_reviews' AS table_name, 'review_date' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE review_date IS NULL) AS failures FROM silver_reviews
UNION ALL SELECT 'silver_reviews' AS table_name, 'review_text' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE review_text IS NULL) AS failures FROM silver_reviews
UNION ALL SELECT 'silver_full_moon_dates' AS table_name, 'full_moon_date' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE full_moon_date IS NULL) AS failures FROM silver_full_moon_dates
UNION ALL SELECT 'silver_full_moon_dates', 'full_moon_date', 'unique', (SELECT count(*) FROM (SELECT full_moon_date FROM silver_full_moon_dates WHERE full_moon_date IS NOT NULL GROUP BY full_moon_date HAVING count(*) > 1))
UNION ALL SELECT 'dim_hosts' AS table_name, 'host_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE host_id IS NULL) AS failures FROM dim_hosts
UNION ALL SELECT 'dim_hosts' AS table_name, 'host_name' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE host_name IS NULL) AS failures FROM dim_hosts
UNION ALL SELECT 'dim_hosts', 'host_id', 'unique', (SELECT count(*) FROM (SELECT host_id FROM dim_hosts WHERE host_id IS NOT NULL GROUP BY host_id HAVING count(*) > 1))
UNION ALL SELECT 'dim_listings' AS table_name, 'listing_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE listing_id IS NULL) AS failures FROM dim_listings
UNION ALL SELECT 'dim_listings' AS table_name, 'host_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE host_id IS NULL) AS failures FROM dim_listings
UNION ALL SELECT 'dim_listings' AS table_name, 'room_type' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE room_type IS NULL) AS failures FROM dim_listings
UNION ALL SELECT 'dim_listings', 'listing_id', 'unique', (SELECT count(*) FROM (SELECT listing_id FROM dim_listings WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) > 1))
UNION ALL SELECT 'fact_reviews' AS table_name, 'listing_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE listing_id IS NULL) AS failures FROM fact_reviews
UNION ALL SELECT 'fact_reviews' AS table_name, 'review_date' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE review_date IS NULL) AS failures FROM fact_reviews
UNION ALL SELECT 'full_moon_reviews' AS table_name, 'listing_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE listing_id IS NULL) AS failures FROM full_moon_reviews
UNION ALL SELECT 'full_moon_reviews' AS table_name, 'full_moon_date' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE full_moon_date IS NULL) AS failures FROM full_moon_reviews
)
