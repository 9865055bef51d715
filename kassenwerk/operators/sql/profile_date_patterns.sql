-- Delivered dates per textual shape with the first three examples, and the count fitting none.
WITH t AS (
  SELECT source_file, source_line, nullif(transaction_date, '') AS v,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'YYYY-MM-DD'
              WHEN regexp_full_match(transaction_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN 'DD-MM-YYYY or MM-DD-YYYY'
              WHEN regexp_full_match(transaction_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'DD/MM/YYYY or MM/DD/YYYY'
              WHEN regexp_full_match(transaction_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN 'DD.MM.YYYY'
              ELSE 'none' END AS pattern
  FROM sales_feed
)
SELECT pattern, count(*) AS rows,
       CASE WHEN pattern = 'none' THEN []::VARCHAR[] ELSE list(v ORDER BY source_file, source_line)[1:3] END AS examples
FROM t GROUP BY pattern
UNION ALL
SELECT 'none', 0, []::VARCHAR[] WHERE NOT EXISTS (SELECT 1 FROM t WHERE pattern = 'none')
