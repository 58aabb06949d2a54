SELECT export_file, record_no, listing_id, review_date, export_date,
       CAST(export_date - review_date AS INTEGER) AS days_late
FROM export_lateness WHERE export_date - review_date > 30
