-- Distinct raw values against distinct lower-cased, trimmed values for ten categorical columns.
WITH long AS (
  SELECT 'transaction_status' AS column_name, nullif(transaction_status, '') AS v FROM sales_feed
  UNION ALL SELECT 'store_type', nullif(store_type, '') FROM sales_feed
  UNION ALL SELECT 'store_name', nullif(store_name, '') FROM sales_feed
  UNION ALL SELECT 'district_name', nullif(district_name, '') FROM sales_feed
  UNION ALL SELECT 'customer_loyalty_status', nullif(customer_loyalty_status, '') FROM sales_feed
  UNION ALL SELECT 'product_category', nullif(product_category, '') FROM sales_feed
  UNION ALL SELECT 'product_department', nullif(product_department, '') FROM sales_feed
  UNION ALL SELECT 'payment_method', nullif(payment_method, '') FROM sales_feed
  UNION ALL SELECT 'discount_applied', nullif(discount_applied, '') FROM sales_feed
  UNION ALL SELECT 'tax_rate', nullif(tax_rate, '') FROM sales_feed
)
SELECT column_name, count(DISTINCT v) AS raw_distinct,
       count(DISTINCT lower(regexp_replace(v, '^\s+|\s+$', '', 'g'))) AS folded_distinct,
       count(DISTINCT v) <> count(DISTINCT lower(regexp_replace(v, '^\s+|\s+$', '', 'g'))) AS drift
FROM long GROUP BY column_name
