SELECT 'bronze_hosts' AS table_name, count(*) AS row_count FROM bronze_hosts
UNION ALL SELECT 'bronze_listings', count(*) FROM bronze_listings
UNION ALL SELECT 'bronze_reviews', count(*) FROM bronze_reviews
UNION ALL SELECT 'bronze_full_moon_dates', count(*) FROM bronze_full_moon_dates
UNION ALL SELECT 'silver_hosts', count(*) FROM silver_hosts
UNION ALL SELECT 'silver_listings', count(*) FROM silver_listings
UNION ALL SELECT 'silver_reviews', count(*) FROM silver_reviews
UNION ALL SELECT 'silver_full_moon_dates', count(*) FROM silver_full_moon_dates
UNION ALL SELECT 'dim_listings', count(*) FROM dim_listings
UNION ALL SELECT 'dim_hosts', count(*) FROM dim_hosts
UNION ALL SELECT 'fact_reviews', count(*) FROM fact_reviews
UNION ALL SELECT 'full_moon_reviews', count(*) FROM full_moon_reviews
