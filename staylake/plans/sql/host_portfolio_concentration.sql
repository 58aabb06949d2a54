WITH active AS (
  SELECT total_listings AS c, row_number() OVER (ORDER BY total_listings DESC, host_id) AS r
  FROM dim_hosts WHERE total_listings > 0
),
t AS (SELECT count(*) AS hosts, coalesce(sum(c), 0) AS listings, sum(c) FILTER (WHERE c >= 10) AS pro FROM active)
SELECT CAST(t.hosts AS BIGINT) AS hosts, CAST(t.listings AS BIGINT) AS listings,
       CAST(ceil(t.hosts * 0.01) AS BIGINT) AS top1pct_hosts,
       CASE WHEN t.listings IS NULL OR t.listings = 0 THEN 0.0
            ELSE 100.0 * (SELECT sum(c) FROM active WHERE r <= ceil(t.hosts * 0.01)) / t.listings END
         AS top1pct_listing_share,
       CAST(ceil(t.hosts * 0.10) AS BIGINT) AS top10pct_hosts,
       CASE WHEN t.listings IS NULL OR t.listings = 0 THEN 0.0
            ELSE 100.0 * (SELECT sum(c) FROM active WHERE r <= ceil(t.hosts * 0.10)) / t.listings END
         AS top10pct_listing_share,
       CASE WHEN t.listings IS NULL OR t.listings = 0 THEN 0.0
            ELSE 100.0 * coalesce(t.pro, 0) / t.listings END AS pro_host_listing_share
FROM t
