SELECT room_type, event_reviews, other_reviews, event_avg, other_avg, event_avg - other_avg AS lift
FROM (
  SELECT room_type,
         count(*) FILTER (WHERE is_event) AS event_reviews,
         count(*) FILTER (WHERE NOT is_event) AS other_reviews,
         avg(sentiment_score) FILTER (WHERE is_event) AS event_avg,
         avg(sentiment_score) FILTER (WHERE NOT is_event) AS other_avg
  FROM (SELECT *, review_date IN (SELECT event_day FROM event_days) AS is_event FROM selected_reviews)
  GROUP BY room_type
)
