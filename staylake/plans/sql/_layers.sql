-- Silver and gold tables and the default report selection, as DuckDB CTEs over the raw tables.
bronze_hosts AS (SELECT id, name, is_superhost, created_at, updated_at FROM raw_hosts),
bronze_listings AS (
  SELECT id, listing_url, name, room_type, minimum_nights, host_id, price, created_at, updated_at FROM raw_listings
),
bronze_reviews AS (SELECT listing_id, date, reviewer_name, comments, sentiment FROM raw_reviews),
bronze_full_moon_dates AS (SELECT CAST(full_moon_date AS DATE) AS full_moon_date FROM full_moon_dates),
calendar AS (
  SELECT CAST(full_moon_date AS DATE) AS full_moon_date FROM full_moon_dates
),
silver_hosts AS (
  SELECT id AS host_id, coalesce(name, 'Anonymous') AS host_name,
         coalesce(is_superhost = 't', false) AS is_superhost,
         CAST(created_at AS DATE) AS host_since, CAST(updated_at AS DATE) AS updated_at
  FROM raw_hosts
),
silver_listings AS (
  SELECT id AS listing_id, listing_url, name AS listing_name, host_id, room_type,
         CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) END AS price,
         CASE WHEN minimum_nights > 30 THEN 30 WHEN minimum_nights < 1 THEN 1 ELSE minimum_nights END
           AS minimum_nights,
         created_at, updated_at
  FROM raw_listings
  WHERE price IS NOT NULL AND room_type IS NOT NULL
),
silver_reviews AS (
  SELECT listing_id, review_date, reviewer_name, review_text, sentiment,
         CAST(CASE sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'negative' THEN -1 END AS INTEGER)
           AS sentiment_score
  FROM (
    SELECT listing_id, CAST(date AS DATE) AS review_date, reviewer_name, comments AS review_text,
           lower(regexp_replace(sentiment, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS sentiment
    FROM raw_reviews
    WHERE date IS NOT NULL AND regexp_matches(comments, '\P{Zs}')
  )
),
silver_full_moon_dates AS (
  SELECT full_moon_date, CAST(full_moon_date + 1 AS DATE) AS full_moon_date_plus_1 FROM calendar
),
review_rollup AS (
  SELECT listing_id, count(*) AS number_of_reviews, avg(sentiment_score) AS avg_sentiment,
         count(*) FILTER (WHERE sentiment = 'positive') AS positive_reviews,
         count(*) FILTER (WHERE sentiment = 'negative') AS negative_reviews,
         count(*) FILTER (WHERE sentiment = 'neutral') AS neutral_reviews,
         min(review_date) AS first_review, max(review_date) AS last_review
  FROM silver_reviews GROUP BY listing_id
),
dim_listings AS (
  SELECT l.listing_id, l.listing_name, l.listing_url, l.host_id, h.host_name, h.is_superhost, l.room_type,
         l.price, l.minimum_nights, CAST(coalesce(r.number_of_reviews, 0) AS BIGINT) AS number_of_reviews,
         r.avg_sentiment, CAST(r.positive_reviews AS BIGINT) AS positive_reviews,
         CAST(r.negative_reviews AS BIGINT) AS negative_reviews, CAST(r.neutral_reviews AS BIGINT) AS neutral_reviews,
         round((((r.avg_sentiment + 1) / 2) * 4 + 1) * 100) / 100 AS review_scores_rating,
         r.first_review, r.last_review, l.created_at, l.updated_at
  FROM silver_listings l
  LEFT JOIN silver_hosts h ON l.host_id = h.host_id
  LEFT JOIN review_rollup r ON l.listing_id = r.listing_id
),
host_rollup AS (
  SELECT host_id, count(*) AS total_listings, avg(price) AS avg_price,
         CAST(sum(number_of_reviews) AS BIGINT) AS total_reviews
  FROM dim_listings GROUP BY host_id
),
dim_hosts AS (
  SELECT h.host_id, h.host_name, h.is_superhost, h.host_since, h.updated_at,
         CAST(coalesce(r.total_listings, 0) AS BIGINT) AS total_listings, r.avg_price, r.total_reviews,
         coalesce(r.total_listings, 0) > 1 AS is_multi_host
  FROM silver_hosts h LEFT JOIN host_rollup r ON h.host_id = r.host_id
),
fact_reviews AS (
  SELECT r.listing_id, r.review_date, r.reviewer_name, r.review_text, r.sentiment, r.sentiment_score,
         l.listing_name, l.room_type, l.price, h.host_name, h.is_superhost
  FROM silver_reviews r
  JOIN silver_listings l ON r.listing_id = l.listing_id
  LEFT JOIN silver_hosts h ON l.host_id = h.host_id
),
full_moon_reviews AS (
  SELECT r.listing_id, r.review_date, r.reviewer_name, r.review_text, r.sentiment, r.sentiment_score,
         l.listing_name, l.room_type, l.price, c.full_moon_date, true AS is_full_moon_review
  FROM silver_reviews r
  JOIN calendar c ON r.review_date BETWEEN c.full_moon_date AND CAST(c.full_moon_date + 1 AS DATE)
  JOIN silver_listings l ON r.listing_id = l.listing_id
),
bounds AS (
  SELECT min(price) AS price_min, CASE WHEN max(price) > 1000 THEN CAST(1000 AS DOUBLE) ELSE max(price) END
           AS price_max
  FROM dim_listings
),
selected_listings AS (
  SELECT d.* FROM dim_listings d WHERE d.price BETWEEN (SELECT price_min FROM bounds) AND (SELECT price_max FROM bounds)
),
selected_reviews AS (
  SELECT * FROM fact_reviews WHERE listing_id IN (SELECT listing_id FROM selected_listings)
),
selected_events AS (
  SELECT * FROM full_moon_reviews WHERE listing_id IN (SELECT listing_id FROM selected_listings)
),
event_days AS (
  SELECT DISTINCT CAST(full_moon_date + k AS DATE) AS event_day FROM calendar, (VALUES (0), (1)) AS t(k)
),
export_fields AS (
  SELECT export_file, record_no, record,
         regexp_full_match(record, '(?s)("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)') AS shaped,
         [regexp_extract(record, '(?s)^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 1),
          regexp_extract(record, '(?s)^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 2),
          regexp_extract(record, '(?s)^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 3),
          regexp_extract(record, '(?s)^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 4),
          regexp_extract(record, '(?s)^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 5)] AS raw_fields
  FROM review_exports WHERE record_no > 0
),
export_unquoted AS (
  SELECT export_file, record_no, record, shaped,
         [CASE WHEN f IN ('', '""') THEN NULL WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"')
               ELSE f END FOR f IN raw_fields] AS f
  FROM export_fields
),
export_classified AS (
  SELECT export_file, record_no, record,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS listing_id,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE)
         END AS date,
         f[3] AS reviewer_name, f[4] AS comments, f[5] AS sentiment,
         CASE WHEN NOT shaped THEN 'not 5 well-quoted fields'
              WHEN f[1] IS NOT NULL AND NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
                THEN 'listing_id is not a 64-bit integer'
              WHEN f[2] IS NOT NULL AND NOT (regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                             AND try_strptime(f[2], '%Y-%m-%d') IS NOT NULL)
                THEN 'date is not a yyyy-MM-dd calendar date'
         END AS reason
  FROM export_unquoted
),
export_clean AS (
  SELECT export_file, record_no, listing_id, review_date, reviewer_name, review_text, sentiment,
         CAST(CASE sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'negative' THEN -1 END AS INTEGER)
           AS sentiment_score,
         record
  FROM (
    SELECT export_file, record_no, listing_id, date AS review_date, reviewer_name, comments AS review_text,
           lower(regexp_replace(sentiment, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS sentiment, record
    FROM export_classified
    WHERE reason IS NULL AND date IS NOT NULL AND regexp_matches(comments, '\P{Zs}')
  )
),
export_loaded AS (
  SELECT export_file, record_no, listing_id, review_date, reviewer_name, review_text, sentiment, sentiment_score
  FROM (SELECT *, row_number() OVER (PARTITION BY record ORDER BY export_file, record_no) AS occurrence
        FROM export_clean)
  WHERE occurrence = 1
),
export_lateness AS (
  SELECT *, CAST(strptime(regexp_extract(export_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '%Y-%m-%d') AS DATE)
           AS export_date
  FROM export_loaded
),
listing_history AS (
  WITH entries AS (
    SELECT id, name, room_type, minimum_nights, host_id, price, updated_at,
           0 AS entry_rank, CAST(NULL AS BIGINT) AS change_id, false AS deleted
    FROM raw_listings
    UNION ALL
    SELECT DISTINCT id, name, room_type, minimum_nights, host_id, price, updated_at, 1, change_id, op = 'delete'
    FROM listing_changes
  ),
  with_next AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at NULLS FIRST, entry_rank, change_id NULLS FIRST) AS valid_to
    FROM entries
  )
  SELECT id,
         CAST(row_number() OVER (PARTITION BY id ORDER BY updated_at NULLS FIRST, entry_rank, change_id NULLS FIRST) AS INTEGER)
           AS version_no,
         change_id, name, room_type, minimum_nights, host_id, price, updated_at AS valid_from, valid_to,
         valid_to IS NULL AS is_current
  FROM with_next WHERE NOT deleted
),
merged_listings AS (
  WITH entries AS (
    SELECT id, listing_url, name, room_type, minimum_nights, host_id, price, updated_at,
           0 AS entry_rank, CAST(NULL AS BIGINT) AS change_id, false AS deleted
    FROM raw_listings
    UNION ALL
    SELECT DISTINCT id, listing_url, name, room_type, minimum_nights, host_id, price, updated_at,
           1, change_id, op = 'delete'
    FROM listing_changes
  ),
  ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, entry_rank DESC, change_id DESC NULLS LAST)
             AS pick
    FROM entries
  )
  SELECT id, listing_url, name, room_type, minimum_nights, host_id, price, updated_at, change_id AS last_change_id
  FROM ranked WHERE pick = 1 AND NOT deleted
)
