SELECT room_type, count(*) AS listings,
       round_even(avg(price) * 100, 0) / 100 AS avg_price,
       round_even(quantile_cont(price, 0.5) * 100, 0) / 100 AS median_price,
       round_even(avg(review_scores_rating) * 100, 0) / 100 AS avg_rating,
       CAST(sum(number_of_reviews) AS BIGINT) AS total_reviews,
       round_even(avg(minimum_nights) * 100, 0) / 100 AS avg_minimum_nights
FROM selected_listings GROUP BY room_type
