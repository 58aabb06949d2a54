SELECT 100.0 * avg(CAST(is_superhost AS INTEGER)) AS superhost_pct,
       100.0 * avg(CAST(is_multi_host AS INTEGER)) AS multi_host_pct
FROM dim_hosts
