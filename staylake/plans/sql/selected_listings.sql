SELECT * FROM selected_listings
