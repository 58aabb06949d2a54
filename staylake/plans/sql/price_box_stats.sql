SELECT room_type, listings, q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM selected_listings s
        WHERE s.room_type = w.room_type AND s.price <= 500
          AND (s.price < w.lower_whisker OR s.price > w.upper_whisker)) AS outliers
FROM (
  SELECT q.*,
         (SELECT min(price) FROM selected_listings s WHERE s.room_type = q.room_type AND s.price <= 500
            AND s.price >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
         (SELECT max(price) FROM selected_listings s WHERE s.room_type = q.room_type AND s.price <= 500
            AND s.price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
  FROM (SELECT room_type, count(*) AS listings, quantile_cont(price, 0.25) AS q1,
               quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
        FROM selected_listings WHERE price <= 500 GROUP BY room_type) q
) w
