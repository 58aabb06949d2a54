SELECT * FROM selected_reviews WHERE review_date IN (SELECT event_day FROM event_days)
