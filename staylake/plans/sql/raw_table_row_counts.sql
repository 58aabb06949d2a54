SELECT 'raw_hosts' AS table_name, count(*) AS row_count FROM raw_hosts
UNION ALL SELECT 'raw_listings', count(*) FROM raw_listings
UNION ALL SELECT 'raw_reviews', count(*) FROM raw_reviews
UNION ALL SELECT 'full_moon_dates', count(*) FROM full_moon_dates
UNION ALL SELECT 'review_exports', count(*) FROM review_exports
UNION ALL SELECT 'listing_changes', count(*) FROM listing_changes
