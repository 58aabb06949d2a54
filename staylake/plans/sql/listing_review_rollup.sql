SELECT listing_id, number_of_reviews, avg_sentiment, positive_reviews, negative_reviews, neutral_reviews,
       first_review, last_review
FROM review_rollup
