SELECT count(*) AS total_listings, avg(price) AS avg_price, avg(review_scores_rating) AS avg_rating,
       (SELECT count(*) FROM fact_reviews) AS total_reviews
FROM dim_listings
