SELECT 'bronze_hosts' AS table_name, count(*) AS row_count FROM bronze_hosts
UNION ALL SELECT 'bronze_listings', count(*) FROM bronze_listings
UNION ALL SELECT 'bronze_reviews', count(*) FROM bronze_reviews
UNION ALL SELECT 'bronze_full_moon_dates', count(*) FROM bronze_full_moon_dates
