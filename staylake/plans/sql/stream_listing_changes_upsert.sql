WITH entries AS (
  SELECT id, listing_url, name, room_type, minimum_nights, host_id, price, updated_at,
         0 AS entry_rank, CAST(NULL AS BIGINT) AS change_id, false AS deleted
  FROM raw_listings
  UNION ALL
  SELECT DISTINCT id, listing_url, name, room_type, minimum_nights, host_id, price, updated_at,
         1, change_id, op = 'delete'
  FROM listing_changes
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, entry_rank DESC, change_id DESC NULLS LAST)
           AS pick
  FROM entries
)
SELECT id, listing_url, name, room_type, minimum_nights, host_id, price, updated_at, change_id AS last_change_id
FROM ranked WHERE pick = 1 AND NOT deleted
