-- Frequency of every raw value (an empty field is NULL) of three categorical columns.
SELECT column_name, value, count(*) AS rows
FROM (
  SELECT 'transaction_status' AS column_name, nullif(transaction_status, '') AS value FROM sales_feed
  UNION ALL SELECT 'store_type', nullif(store_type, '') FROM sales_feed
  UNION ALL SELECT 'payment_method', nullif(payment_method, '') FROM sales_feed
) t
GROUP BY column_name, value
