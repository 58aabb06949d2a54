SELECT e.n AS event_reviews, t.n AS total_reviews,
       CASE WHEN t.n = 0 THEN 0.0 ELSE 100.0 * e.n / t.n END AS event_pct
FROM (SELECT count(*) AS n FROM full_moon_reviews) e, (SELECT count(*) AS n FROM fact_reviews) t
