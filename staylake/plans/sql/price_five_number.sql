SELECT count(*) AS listings, min(price) AS min_price, quantile_cont(price, 0.25) AS q1,
       quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3, max(price) AS max_price
FROM selected_listings
