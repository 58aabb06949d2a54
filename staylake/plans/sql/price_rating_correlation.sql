SELECT count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(price) > 0 AND stddev_samp(review_scores_rating) > 0
            THEN covar_samp(price, review_scores_rating) / (stddev_samp(price) * stddev_samp(review_scores_rating))
       END AS correlation
FROM selected_listings WHERE review_scores_rating IS NOT NULL AND price <= 500
