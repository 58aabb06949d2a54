SELECT id, count(*) AS occurrences FROM raw_listings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
