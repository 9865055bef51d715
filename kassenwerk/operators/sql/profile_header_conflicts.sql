-- Repeated invoice numbers whose header attributes disagree, per attribute.
WITH inv AS (
  SELECT invoice_number, count(*) AS n,
         count(DISTINCT nullif(transaction_date, '')) > 1 AS transaction_date,
         count(DISTINCT nullif(store_id, '')) > 1 AS store_id,
         count(DISTINCT nullif(customer_id, '')) > 1 AS customer_id,
         count(DISTINCT nullif(payment_method, '')) > 1 AS payment_method,
         count(DISTINCT nullif(sales_staff_id, '')) > 1 AS sales_staff_id
  FROM sales_feed WHERE nullif(invoice_number, '') IS NOT NULL
  GROUP BY invoice_number HAVING count(*) > 1
),
c AS (
  SELECT 'transaction_date' AS attribute, count(*) AS repeated_invoices, count(*) FILTER (WHERE transaction_date) AS conflicting FROM inv
  UNION ALL SELECT 'store_id', count(*), count(*) FILTER (WHERE store_id) FROM inv
  UNION ALL SELECT 'customer_id', count(*), count(*) FILTER (WHERE customer_id) FROM inv
  UNION ALL SELECT 'payment_method', count(*), count(*) FILTER (WHERE payment_method) FROM inv
  UNION ALL SELECT 'sales_staff_id', count(*), count(*) FILTER (WHERE sales_staff_id) FROM inv
)
SELECT attribute, repeated_invoices, conflicting,
       CASE WHEN repeated_invoices > 0 THEN conflicting / repeated_invoices END AS share
FROM c
