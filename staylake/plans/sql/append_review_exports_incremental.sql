SELECT * FROM export_loaded
