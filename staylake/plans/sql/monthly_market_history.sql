WITH months AS (
  SELECT m, m + INTERVAL 1 MONTH AS ends, row_number() OVER (ORDER BY m) AS i
  FROM (SELECT DISTINCT date_trunc('month', updated_at)::TIMESTAMP AS m FROM listing_changes WHERE updated_at IS NOT NULL)
),
offers AS (
  SELECT i, id, room_type,
         CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) END AS price
  FROM months JOIN listing_history ON valid_from < ends AND (valid_to IS NULL OR valid_to >= ends)
  WHERE price IS NOT NULL AND room_type IS NOT NULL
),
entered AS (SELECT i, room_type, count(*) AS n FROM offers o
            WHERE NOT EXISTS (SELECT 1 FROM offers p WHERE p.id = o.id AND p.room_type = o.room_type AND p.i = o.i - 1) GROUP BY ALL),
gone AS (SELECT i + 1 AS i, room_type, count(*) AS n FROM offers o
         WHERE NOT EXISTS (SELECT 1 FROM offers p WHERE p.id = o.id AND p.room_type = o.room_type AND p.i = o.i + 1) GROUP BY ALL),
present AS (SELECT i, room_type FROM offers UNION SELECT i + 1, room_type FROM offers)
SELECT strftime(m, '%Y-%m') AS month, p.room_type, count(o.id) AS listings, avg(o.price) AS avg_price, median(o.price) AS median_price,
       CASE WHEN p.i > 1 THEN coalesce(any_value(e.n), 0) END AS entered, CASE WHEN p.i > 1 THEN coalesce(any_value(g.n), 0) END AS gone
FROM present p JOIN months USING (i)
LEFT JOIN offers o ON o.i = p.i AND o.room_type = p.room_type
LEFT JOIN entered e ON e.i = p.i AND e.room_type = p.room_type
LEFT JOIN gone g ON g.i = p.i AND g.room_type = p.room_type
GROUP BY p.i, m, p.room_type
