-- The Unknown member of each dimension: an existing key -1 row as it is, else the seed.
SELECT 'supplier' AS dimension, -1 AS key,
       coalesce((SELECT supplier_id FROM supplier_dim WHERE supplier_key = -1), -1) AS natural_id,
       coalesce((SELECT supplier_name FROM supplier_dim WHERE supplier_key = -1), 'Unknown') AS name
UNION ALL
SELECT 'product', -1, coalesce((SELECT product_id FROM product_dim WHERE product_key = -1), -1),
       coalesce((SELECT product_name FROM product_dim WHERE product_key = -1), 'Unknown')
UNION ALL
SELECT 'store', -1, coalesce((SELECT store_id FROM store_dim WHERE store_key = -1), -1),
       coalesce((SELECT store_name FROM store_dim WHERE store_key = -1), 'Unknown')
UNION ALL
SELECT 'customer', -1, coalesce((SELECT customer_id FROM customer_dim WHERE customer_key = -1), -1),
       coalesce((SELECT customer_name FROM customer_dim WHERE customer_key = -1), 'Walk-in')
UNION ALL
SELECT 'date', -1, NULL, 'Unknown'
