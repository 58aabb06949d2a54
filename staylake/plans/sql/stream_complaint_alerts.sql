WITH complaints AS (
  SELECT listing_id, review_date FROM export_lateness
  WHERE sentiment_score = -1 AND listing_id IS NOT NULL AND date_diff('day', review_date, export_date) <= 30
),
marked AS (
  SELECT *, CASE WHEN review_date - lag(review_date) OVER w <= 7 THEN 0 ELSE 1 END AS begins
  FROM complaints WINDOW w AS (PARTITION BY listing_id ORDER BY review_date)
),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY listing_id ORDER BY review_date ROWS UNBOUNDED PRECEDING) AS episode FROM marked
)
SELECT listing_id, min(review_date) AS first_date, max(review_date) AS last_date, count(*) AS complaints
FROM numbered GROUP BY listing_id, episode HAVING count(*) >= 3
