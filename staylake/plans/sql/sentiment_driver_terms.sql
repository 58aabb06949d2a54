WITH labelled AS MATERIALIZED (
  SELECT row_number() OVER () AS review, sentiment, review_text
  FROM silver_reviews WHERE sentiment IN ('positive', 'negative')
),
words AS (
  SELECT DISTINCT review, sentiment, word
  FROM (SELECT review, sentiment, lower(unnest(regexp_extract_all(review_text, '\p{L}+'))) AS word FROM labelled)
),
counts AS (
  SELECT word, count(*) FILTER (WHERE sentiment = 'positive') AS positive_reviews,
         count(*) FILTER (WHERE sentiment = 'negative') AS negative_reviews
  FROM words GROUP BY word
),
totals AS (
  SELECT count(*) FILTER (WHERE sentiment = 'positive') AS p, count(*) FILTER (WHERE sentiment = 'negative') AS n
  FROM labelled
),
shares AS (
  SELECT word, positive_reviews, negative_reviews,
         coalesce(100.0 * positive_reviews / nullif(p, 0), 0) AS positive_pct,
         coalesce(100.0 * negative_reviews / nullif(n, 0), 0) AS negative_pct
  FROM counts, totals
)
SELECT *, negative_pct - positive_pct AS lean FROM shares
