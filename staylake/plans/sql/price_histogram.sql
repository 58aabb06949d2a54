SELECT bin, CAST((bin - 1) * 10 AS DOUBLE) AS bin_low, CAST(bin * 10 AS DOUBLE) AS bin_high, count(*) AS listings
FROM (SELECT least(CAST(floor(price / 10.0) AS INTEGER) + 1, 50) AS bin
      FROM selected_listings WHERE price BETWEEN 0 AND 500)
GROUP BY bin
