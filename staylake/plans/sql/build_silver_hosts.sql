SELECT * FROM silver_hosts
