SELECT id, nullif(name, '') AS name, nullif(is_superhost, '') AS is_superhost, created_at, updated_at FROM raw_hosts
