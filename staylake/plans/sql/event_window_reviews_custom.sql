SELECT f.listing_id, f.review_date, f.sentiment_score, c.full_moon_date,
       CAST(f.review_date - c.full_moon_date AS INTEGER) AS day_offset
FROM fact_reviews f JOIN calendar c ON f.review_date BETWEEN c.full_moon_date AND CAST(c.full_moon_date + 1 AS DATE)
