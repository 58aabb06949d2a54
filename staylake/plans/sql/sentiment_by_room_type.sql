SELECT room_type, avg(sentiment_score) AS avg_sentiment FROM selected_reviews GROUP BY room_type
ORDER BY avg_sentiment DESC NULLS LAST, room_type
