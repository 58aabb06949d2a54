WITH counts AS (SELECT listing_id, date_trunc('month', review_date) AS m, count(*) AS n FROM silver_reviews GROUP BY ALL),
market AS (SELECT m, sum(n) AS n FROM counts GROUP BY m),
listings AS (SELECT listing_id, min(m) AS first, sum(n) AS n FROM counts GROUP BY listing_id),
market_before AS (SELECT m, coalesce(sum(n) OVER (ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier FROM market),
splits AS (
  SELECT l.listing_id, s.m AS s, l.n, s.earlier - f.earlier AS A_all, (SELECT sum(n) FROM market) - s.earlier AS B_all,
         (SELECT sum(c.n) FROM counts c WHERE c.listing_id = l.listing_id AND c.m < s.m) AS a
  FROM listings l JOIN market_before f ON f.m = l.first JOIN market_before s ON s.m > l.first
),
rated AS (
  SELECT *, n - a AS b, a * ln(a / (n * A_all / (A_all + B_all)))
         + CASE WHEN n > a THEN (n - a) * ln((n - a) / (n * B_all / (A_all + B_all))) ELSE 0 END AS strength
  FROM splits
)
SELECT listing_id, strftime(s, '%Y-%m') AS shift_month, a::BIGINT AS reviews_before, b::BIGINT AS reviews_after,
       (b / B_all) / (a / A_all) AS share_ratio, strength
FROM rated QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY round(strength, 9) DESC, s DESC) = 1
