SELECT review_date, count(*) AS reviews,
       count(*) FILTER (WHERE sentiment_score = 1) AS positive,
       count(*) FILTER (WHERE sentiment_score = 0) AS neutral,
       count(*) FILTER (WHERE sentiment_score = -1) AS negative
FROM export_lateness WHERE export_date - review_date <= 30
GROUP BY review_date
