WITH shifts AS (SELECT CAST(range AS INTEGER) AS shift_days FROM range(28) WHERE range <> 1),
moved AS (SELECT DISTINCT shift_days, CAST(event_day + shift_days AS DATE) AS event_day FROM event_days, shifts),
reviews AS (
  SELECT s.shift_days, r.sentiment_score, r.review_date IS NOT NULL AS is_review, m.event_day IS NOT NULL AS is_event
  FROM shifts s
  LEFT JOIN selected_reviews r ON true
  LEFT JOIN moved m ON m.shift_days = s.shift_days AND m.event_day = r.review_date
),
figures AS (
  SELECT shift_days, count(*) FILTER (WHERE is_event) AS event_reviews,
         coalesce(100.0 * count(*) FILTER (WHERE is_event) / nullif(count(*) FILTER (WHERE is_review), 0), 0) AS event_pct,
         avg(sentiment_score) FILTER (WHERE is_event) AS event_avg,
         avg(sentiment_score) FILTER (WHERE NOT is_event) AS other_avg
  FROM reviews GROUP BY shift_days
)
SELECT *, event_avg - other_avg AS lift,
       abs(event_avg - other_avg) >= (SELECT abs(event_avg - other_avg) FROM figures WHERE shift_days = 0) - 1e-9 AS as_strong
FROM figures
