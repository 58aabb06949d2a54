SELECT CAST(year(min(review_date)) AS INTEGER) AS first_year, CAST(year(max(review_date)) AS INTEGER) AS last_year
FROM fact_reviews
