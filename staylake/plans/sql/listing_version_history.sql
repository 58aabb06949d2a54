SELECT * FROM listing_history
