SELECT c.full_moon_date, count(*) AS event_reviews, avg(e.sentiment_score) AS avg_sentiment
FROM export_lateness e
JOIN calendar c ON e.review_date BETWEEN c.full_moon_date AND CAST(c.full_moon_date + 1 AS DATE)
WHERE e.export_date - e.review_date <= 30
  AND e.listing_id IN (SELECT listing_id FROM silver_listings WHERE listing_id IS NOT NULL)
GROUP BY c.full_moon_date
