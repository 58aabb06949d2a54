SELECT e.n AS event_reviews, CASE WHEN e.n = 0 THEN 0.0 ELSE e.a END AS event_avg,
       r.n AS reviews, CASE WHEN r.n = 0 THEN 0.0 ELSE r.a END AS overall_avg
FROM (SELECT count(*) AS n, avg(sentiment_score) AS a FROM selected_events) e,
     (SELECT count(*) AS n, avg(sentiment_score) AS a FROM selected_reviews) r
