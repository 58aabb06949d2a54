WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS review, strftime(date, '%Y-%m') AS month, comments
  FROM (SELECT date, comments FROM raw_reviews UNION ALL SELECT date, comments FROM partner_reviews)
  WHERE date IS NOT NULL AND regexp_matches(comments, '\P{Zs}')
),
words AS (SELECT review, lower(unnest(regexp_extract_all(comments, '\p{L}+'))) AS word FROM texts),
scores AS (
  SELECT review, language, count(*) AS n
  FROM words JOIN (SELECT DISTINCT lower(word) AS word, language FROM language_words) USING (word)
  GROUP BY review, language
),
top_scores AS (SELECT * FROM scores QUALIFY n = max(n) OVER (PARTITION BY review)),
languages AS (SELECT review, CASE WHEN count(*) = 1 THEN min(language) END AS language FROM top_scores GROUP BY review),
counts AS (
  SELECT month, coalesce(language, 'und') AS language, count(*) AS reviews
  FROM texts LEFT JOIN languages USING (review) GROUP BY 1, 2
)
SELECT month, language, reviews, 100.0 * reviews / sum(reviews) OVER (PARTITION BY month) AS share_pct FROM counts
