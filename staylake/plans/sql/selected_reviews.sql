SELECT * FROM selected_reviews
