SELECT 'raw_hosts' AS table_name, count(*) AS row_count FROM raw_hosts
UNION ALL SELECT 'raw_listings', count(*) FROM raw_listings
UNION ALL SELECT 'raw_reviews', count(*) FROM raw_reviews
