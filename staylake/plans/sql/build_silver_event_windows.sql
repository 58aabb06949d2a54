SELECT * FROM silver_full_moon_dates
