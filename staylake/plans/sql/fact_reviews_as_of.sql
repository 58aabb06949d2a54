SELECT r.export_file, r.record_no, r.listing_id, r.review_date, r.sentiment_score,
       v.version_no, v.host_id, v.room_type,
       CASE WHEN regexp_full_match(replace(replace(v.price, '$', ''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(replace(replace(v.price, '$', ''), ',', '') AS DOUBLE) END AS price
FROM export_loaded r
LEFT JOIN listing_history v
  ON v.id = r.listing_id AND v.valid_from < CAST(r.review_date + 1 AS TIMESTAMP)
  AND (v.valid_to IS NULL OR v.valid_to >= CAST(r.review_date + 1 AS TIMESTAMP))
