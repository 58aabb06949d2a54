SELECT * FROM host_rollup
