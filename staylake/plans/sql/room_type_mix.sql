SELECT room_type, count(*) AS listings, (SELECT count(*) FROM selected_listings) AS selection_size,
       100.0 * count(*) / (SELECT count(*) FROM selected_listings) AS share_pct
FROM selected_listings GROUP BY room_type
