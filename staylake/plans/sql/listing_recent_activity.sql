WITH as_of AS (SELECT max(review_date) AS d FROM silver_reviews),
recent AS (
  SELECT listing_id, count(*) AS n FROM silver_reviews
  WHERE review_date > CAST((SELECT d FROM as_of) - 365 AS DATE) GROUP BY listing_id
)
SELECT l.listing_id, l.room_type, l.number_of_reviews, CAST(coalesce(r.n, 0) AS BIGINT) AS reviews_last_12m,
       l.last_review, CAST((SELECT d FROM as_of) - l.last_review AS INTEGER) AS days_since_last_review,
       coalesce(r.n, 0) > 0 AS is_active
FROM dim_listings l LEFT JOIN recent r ON l.listing_id = r.listing_id
