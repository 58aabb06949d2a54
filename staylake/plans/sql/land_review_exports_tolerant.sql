SELECT export_file, record_no, listing_id, date, reviewer_name, comments, sentiment
FROM export_classified WHERE reason IS NULL
