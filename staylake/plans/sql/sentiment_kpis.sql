SELECT count(sentiment) AS labelled,
       CASE WHEN count(sentiment) = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (WHERE sentiment = 'positive') / count(sentiment) END AS positive_pct,
       CASE WHEN count(sentiment) = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (WHERE sentiment = 'neutral') / count(sentiment) END AS neutral_pct,
       CASE WHEN count(sentiment) = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (WHERE sentiment = 'negative') / count(sentiment) END AS negative_pct
FROM selected_reviews
