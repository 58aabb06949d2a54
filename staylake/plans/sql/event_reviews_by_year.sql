SELECT CAST(year(review_date) AS INTEGER) AS year, count(*) AS event_reviews FROM selected_events GROUP BY 1
