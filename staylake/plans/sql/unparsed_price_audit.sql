SELECT price AS price_text, count(*) AS listings FROM raw_listings
WHERE price IS NOT NULL AND room_type IS NOT NULL
  AND NOT regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
GROUP BY price
