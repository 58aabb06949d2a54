SELECT room_type, count(*) AS event_reviews, avg(sentiment_score) AS avg_sentiment
FROM full_moon_reviews GROUP BY room_type
