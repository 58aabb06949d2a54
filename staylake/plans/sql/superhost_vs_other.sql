SELECT is_superhost, count(*) AS listings, avg(price) AS avg_price, avg(review_scores_rating) AS avg_rating,
       CAST(sum(number_of_reviews) AS BIGINT) AS total_reviews
FROM selected_listings WHERE is_superhost IS NOT NULL GROUP BY is_superhost
