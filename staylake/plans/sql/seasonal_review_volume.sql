WITH bounds AS (SELECT min(date_trunc('month', review_date)) AS a, max(date_trunc('month', review_date)) AS b FROM selected_reviews),
months AS (SELECT unnest(generate_series(a::TIMESTAMP, b::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM bounds),
series AS (
  SELECT m, count(r.review_date) AS reviews, row_number() OVER (ORDER BY m) AS i
  FROM months LEFT JOIN selected_reviews r ON date_trunc('month', r.review_date) = m GROUP BY m
),
trended AS (
  SELECT s.m, s.i, s.reviews,
         CASE WHEN count(o.i) = 13 THEN sum(o.reviews * CASE WHEN abs(o.i - s.i) = 6 THEN 0.5 ELSE 1 END)::DOUBLE / 12 END AS trend
  FROM series s JOIN series o ON o.i BETWEEN s.i - 6 AND s.i + 6 GROUP BY ALL
),
ratios AS (
  SELECT month(m) AS c, CASE WHEN sum(trend) > 0 THEN sum(reviews) FILTER (WHERE trend IS NOT NULL) / sum(trend) END AS ratio
  FROM trended GROUP BY 1
),
adjusted AS (
  SELECT t.*, r.ratio / (SELECT avg(ratio) FROM ratios) AS seasonal_index,
         CASE WHEN r.ratio <> 0 THEN t.reviews / (r.ratio / (SELECT avg(ratio) FROM ratios)) END AS adjusted
  FROM trended t JOIN ratios r ON r.c = month(t.m)
),
levels AS (
  SELECT a.i, count(o.adjusted) AS n, avg(o.adjusted) FILTER (WHERE o.i >= a.i) AS now, avg(o.adjusted) FILTER (WHERE o.i < a.i) AS earlier
  FROM adjusted a JOIN adjusted o ON o.i BETWEEN a.i - 12 AND a.i + 11 GROUP BY a.i
)
SELECT strftime(m, '%Y-%m') AS month, reviews, trend, seasonal_index, adjusted,
       CASE WHEN n = 24 AND earlier > 0 THEN now / earlier END AS level_change
FROM adjusted JOIN levels USING (i)
