SELECT sentiment, count(*) AS reviews,
       100.0 * count(*) / (SELECT count(*) FROM selected_reviews WHERE sentiment IS NOT NULL) AS share_pct
FROM selected_reviews WHERE sentiment IS NOT NULL GROUP BY sentiment
