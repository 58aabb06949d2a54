SELECT * FROM dim_hosts
