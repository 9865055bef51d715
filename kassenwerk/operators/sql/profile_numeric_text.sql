-- Plain numbers against other text in quantity, unit price and total, with the five smallest odd tokens.
WITH k AS (
  SELECT 'quantity' AS column_name, nullif(quantity, '') AS v FROM sales_feed
  UNION ALL SELECT 'unit_price', nullif(unit_price, '') FROM sales_feed
  UNION ALL SELECT 'total_amount', nullif(total_amount, '') FROM sales_feed
),
t AS (SELECT column_name, v, coalesce(regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?'), false) AS plain FROM k),
ex AS (
  SELECT column_name, list_sort(list(v))[1:5] AS odd_examples
  FROM (SELECT DISTINCT column_name, v FROM t WHERE NOT plain AND v IS NOT NULL) d
  GROUP BY column_name
)
SELECT t.column_name, count(*) FILTER (WHERE plain) AS plain, count(*) FILTER (WHERE NOT plain) AS other,
       coalesce(any_value(ex.odd_examples), []::VARCHAR[]) AS odd_examples
FROM t LEFT JOIN ex USING (column_name)
GROUP BY t.column_name
