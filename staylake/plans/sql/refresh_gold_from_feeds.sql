WITH listings AS (
  SELECT id AS listing_id, name AS listing_name, listing_url, host_id, room_type,
         CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) END AS price,
         CASE WHEN minimum_nights > 30 THEN 30 WHEN minimum_nights < 1 THEN 1 ELSE minimum_nights END AS minimum_nights,
         updated_at
  FROM merged_listings WHERE price IS NOT NULL AND room_type IS NOT NULL
),
reviews AS (
  SELECT listing_id, review_date, sentiment, sentiment_score FROM silver_reviews
  UNION ALL
  SELECT listing_id, review_date, sentiment, sentiment_score FROM export_loaded
),
rollup_now AS (
  SELECT listing_id, count(*) AS n, avg(sentiment_score) AS avg_sentiment,
         count(*) FILTER (WHERE sentiment = 'positive') AS positive_reviews,
         count(*) FILTER (WHERE sentiment = 'negative') AS negative_reviews,
         count(*) FILTER (WHERE sentiment = 'neutral') AS neutral_reviews,
         min(review_date) AS first_review, max(review_date) AS last_review
  FROM reviews GROUP BY listing_id
)
SELECT l.listing_id, l.listing_name, l.listing_url, l.host_id, h.host_name, h.is_superhost, l.room_type, l.price,
       l.minimum_nights, coalesce(r.n, 0) AS number_of_reviews, r.avg_sentiment, r.positive_reviews,
       r.negative_reviews, r.neutral_reviews,
       round((((r.avg_sentiment + 1) / 2) * 4 + 1) * 100) / 100 AS review_scores_rating,
       r.first_review, r.last_review, l.updated_at
FROM listings l
LEFT JOIN silver_hosts h ON l.host_id = h.host_id
LEFT JOIN rollup_now r ON l.listing_id = r.listing_id
