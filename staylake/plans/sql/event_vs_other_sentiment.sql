SELECT p.period, count(r.listing_id) AS reviews, avg(r.sentiment_score) AS avg_sentiment
FROM (VALUES ('event'), ('other')) AS p(period)
LEFT JOIN (
  SELECT *, CASE WHEN review_date IN (SELECT event_day FROM event_days) THEN 'event' ELSE 'other' END AS period
  FROM selected_reviews
) r ON r.period = p.period
GROUP BY p.period
