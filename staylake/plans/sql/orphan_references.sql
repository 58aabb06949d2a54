SELECT 'listing_host' AS relation, host_id AS key_value, count(*) AS child_rows FROM raw_listings
WHERE host_id IS NOT NULL AND host_id NOT IN (SELECT id FROM raw_hosts WHERE id IS NOT NULL) GROUP BY host_id
UNION ALL
SELECT 'review_listing', listing_id, count(*) FROM raw_reviews
WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT id FROM raw_listings WHERE id IS NOT NULL)
GROUP BY listing_id
