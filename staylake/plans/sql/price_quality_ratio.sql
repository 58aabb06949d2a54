SELECT CASE WHEN avg(review_scores_rating) = 0 THEN NULL ELSE avg(price) / avg(review_scores_rating) END
         AS price_per_rating_point
FROM dim_listings
