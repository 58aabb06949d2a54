WITH limits AS (SELECT CAST(5 * k AS INTEGER) AS max_price FROM range(1, 201) AS r(k)),
choices AS (SELECT DISTINCT room_type FROM dim_listings UNION ALL SELECT NULL),
facts AS (
  SELECT listing_id, room_type, count(*) AS reviews, count(sentiment) AS labelled,
         count(*) FILTER (WHERE sentiment = 'positive') AS positive, count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
         count(*) FILTER (WHERE sentiment = 'negative') AS negative
  FROM fact_reviews GROUP BY ALL
),
events AS (SELECT listing_id, count(*) AS event_reviews FROM full_moon_reviews GROUP BY listing_id),
chosen AS (
  SELECT c.room_type, m.max_price, d.listing_id, d.price, d.review_scores_rating
  FROM choices c CROSS JOIN limits m
  JOIN dim_listings d ON d.price BETWEEN 0 AND m.max_price AND (c.room_type IS NULL OR d.room_type = c.room_type)
),
listing_figures AS (
  SELECT room_type, max_price, count(*) AS listings, avg(price) AS avg_price, avg(review_scores_rating) AS avg_rating
  FROM chosen GROUP BY ALL
),
chosen_ids AS (SELECT DISTINCT room_type, max_price, listing_id FROM chosen),
review_figures AS (
  SELECT i.room_type, i.max_price, sum(f.reviews) AS reviews, sum(labelled) AS labelled, sum(positive) AS positive,
         sum(neutral) AS neutral, sum(negative) AS negative
  FROM chosen_ids i JOIN facts f ON f.listing_id = i.listing_id AND (i.room_type IS NULL OR f.room_type = i.room_type)
  GROUP BY ALL
),
event_figures AS (
  SELECT i.room_type, i.max_price, sum(event_reviews) AS event_reviews FROM chosen_ids i JOIN events USING (listing_id) GROUP BY ALL
)
SELECT c.room_type, m.max_price, CAST(coalesce(listings, 0) AS BIGINT) AS listings, CAST(coalesce(reviews, 0) AS BIGINT) AS reviews,
       CAST(coalesce(event_reviews, 0) AS BIGINT) AS event_reviews,
       coalesce(CASE WHEN reviews > 0 THEN 100.0 * event_reviews / reviews END, 0)::DOUBLE AS event_pct, avg_price, avg_rating,
       CAST(coalesce(labelled, 0) AS BIGINT) AS labelled,
       coalesce(CASE WHEN labelled > 0 THEN 100.0 * positive / labelled END, 0)::DOUBLE AS positive_pct,
       coalesce(CASE WHEN labelled > 0 THEN 100.0 * neutral / labelled END, 0)::DOUBLE AS neutral_pct,
       coalesce(CASE WHEN labelled > 0 THEN 100.0 * negative / labelled END, 0)::DOUBLE AS negative_pct
FROM choices c CROSS JOIN limits m
LEFT JOIN listing_figures l ON l.room_type IS NOT DISTINCT FROM c.room_type AND l.max_price = m.max_price
LEFT JOIN review_figures r ON r.room_type IS NOT DISTINCT FROM c.room_type AND r.max_price = m.max_price
LEFT JOIN event_figures e ON e.room_type IS NOT DISTINCT FROM c.room_type AND e.max_price = m.max_price
