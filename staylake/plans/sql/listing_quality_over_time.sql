WITH days AS (SELECT DISTINCT CAST(updated_at AS DATE) AS day FROM listing_changes WHERE updated_at IS NOT NULL),
state AS (
  SELECT d.day, h.host_id, h.room_type, h.minimum_nights,
         regexp_full_match(replace(replace(h.price, '$', ''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') AS readable
  FROM days d LEFT JOIN listing_history h
    ON h.valid_from < d.day + 1 AND (h.valid_to IS NULL OR h.valid_to >= d.day + 1)
   AND h.price IS NOT NULL AND h.room_type IS NOT NULL
),
counts AS (
  SELECT day, count(room_type) AS listings,
         count(*) FILTER (WHERE room_type IS NOT NULL AND host_id IS NULL) AS host_id,
         count(*) FILTER (WHERE NOT readable) AS price,
         count(*) FILTER (WHERE room_type IS NOT NULL AND minimum_nights IS NULL) AS minimum_nights,
         count(*) FILTER (WHERE room_type NOT IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room')) AS room_type
  FROM state GROUP BY day
),
rows AS (
  UNPIVOT counts ON host_id, price, minimum_nights, room_type INTO NAME column_name VALUE failures
)
SELECT day, column_name, CASE column_name WHEN 'room_type' THEN 'accepted_values' ELSE 'not_null' END AS check_name, listings, failures,
       failures - lag(failures) OVER (PARTITION BY column_name ORDER BY day) AS change
FROM rows
