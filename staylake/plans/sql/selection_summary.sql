SELECT l.listings, r.reviews, e.event_reviews,
       CASE WHEN r.reviews = 0 THEN 0.0 ELSE 100.0 * e.event_reviews / r.reviews END AS event_pct,
       l.avg_price, l.avg_rating
FROM (SELECT count(*) AS listings, avg(price) AS avg_price, avg(review_scores_rating) AS avg_rating
      FROM selected_listings) l,
     (SELECT count(*) AS reviews FROM selected_reviews) r,
     (SELECT count(*) AS event_reviews FROM selected_events) e
