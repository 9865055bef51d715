-- Largest first and second component of dash and slash dates, and the order they imply.
WITH parts AS (
  SELECT 'dash' AS block, CAST(substr(transaction_date, 1, 2) AS INTEGER) AS a, CAST(substr(transaction_date, 4, 2) AS INTEGER) AS b
  FROM sales_feed WHERE regexp_full_match(transaction_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
  UNION ALL
  SELECT 'slash', CAST(substr(transaction_date, 1, 2) AS INTEGER), CAST(substr(transaction_date, 4, 2) AS INTEGER)
  FROM sales_feed WHERE regexp_full_match(transaction_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
)
SELECT block, max(a) AS first_max, max(b) AS second_max,
       CASE WHEN max(a) > 12 THEN 'day-first' WHEN max(b) > 12 THEN 'month-first' ELSE 'AMBIGUOUS' END AS verdict
FROM parts GROUP BY block
