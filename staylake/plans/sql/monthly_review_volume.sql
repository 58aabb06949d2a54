SELECT strftime(review_date, '%Y-%m') AS month, count(*) AS reviews FROM selected_reviews GROUP BY 1
