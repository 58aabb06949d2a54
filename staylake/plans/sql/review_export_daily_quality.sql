WITH days AS (
  SELECT export_file, record_no, record, reason,
         CAST(strptime(regexp_extract(export_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '%Y-%m-%d') AS DATE)
           AS export_date
  FROM export_classified
),
kept AS (
  SELECT CAST(strptime(regexp_extract(export_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '%Y-%m-%d') AS DATE)
           AS export_date, count(*) AS n
  FROM export_clean GROUP BY 1
),
loaded AS (
  SELECT export_date, count(*) AS n, count(*) FILTER (WHERE export_date - review_date > 30) AS late
  FROM export_lateness GROUP BY 1
)
SELECT d.export_date, count(*) AS records, count(*) FILTER (WHERE reason IS NOT NULL) AS malformed,
       CAST(count(*) FILTER (WHERE reason IS NULL) - coalesce(any_value(k.n), 0) AS BIGINT) AS dropped,
       CAST(coalesce(any_value(k.n), 0) - coalesce(any_value(l.n), 0) AS BIGINT) AS repeats,
       CAST(coalesce(any_value(l.n), 0) AS BIGINT) AS loaded, CAST(coalesce(any_value(l.late), 0) AS BIGINT) AS late
FROM days d LEFT JOIN kept k ON d.export_date = k.export_date LEFT JOIN loaded l ON d.export_date = l.export_date
GROUP BY d.export_date
