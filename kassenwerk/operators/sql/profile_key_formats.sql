-- Transaction ids against the 8-4-4-4-12 hex shape and invoice numbers against INV-digits,
-- with the three smallest distinct offenders.
WITH k AS (
  SELECT 'transaction_id' AS column_name, nullif(transaction_id, '') AS v,
         coalesce(regexp_full_match(nullif(transaction_id, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) AS ok
  FROM sales_feed
  UNION ALL
  SELECT 'invoice_number', nullif(invoice_number, ''),
         coalesce(regexp_full_match(nullif(invoice_number, ''), 'INV-[0-9]+'), false)
  FROM sales_feed
),
ex AS (
  SELECT column_name, list_sort(list(v))[1:3] AS examples
  FROM (SELECT DISTINCT column_name, v FROM k WHERE NOT ok AND v IS NOT NULL) d
  GROUP BY column_name
)
SELECT k.column_name, count(*) FILTER (WHERE ok) AS matching, count(*) FILTER (WHERE NOT ok) AS not_matching,
       coalesce(any_value(ex.examples), []::VARCHAR[]) AS examples
FROM k LEFT JOIN ex USING (column_name)
GROUP BY k.column_name
