SELECT export_file, record_no, record, reason FROM export_classified WHERE reason IS NOT NULL
