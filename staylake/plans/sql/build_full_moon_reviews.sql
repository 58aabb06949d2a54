SELECT * FROM full_moon_reviews
