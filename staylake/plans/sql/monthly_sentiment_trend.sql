SELECT strftime(review_date, '%Y-%m') AS month, count(*) AS reviews, count(sentiment) AS labelled,
       avg(sentiment_score) AS avg_sentiment,
       CASE WHEN count(sentiment) = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (WHERE sentiment = 'positive') / count(sentiment) END AS positive_pct
FROM selected_reviews GROUP BY 1
