-- Content fingerprint of every delivered record: SHA-256 of the 38 values in
-- contract order joined by U+001F, NULL and empty hashed alike.
SELECT source_file, source_line,
       sha256(concat_ws(chr(31),
         coalesce(transaction_id, ''), coalesce(invoice_number, ''), coalesce(transaction_date, ''),
         coalesce(transaction_time, ''), coalesce(transaction_status, ''), coalesce(store_id, ''),
         coalesce(store_name, ''), coalesce(store_location, ''), coalesce(store_type, ''),
         coalesce(store_size_sqm, ''), coalesce(district_id, ''), coalesce(district_name, ''),
         coalesce(postal_code, ''), coalesce(customer_id, ''), coalesce(customer_name, ''),
         coalesce(customer_email, ''), coalesce(customer_loyalty_status, ''), coalesce(product_id, ''),
         coalesce(product_name, ''), coalesce(product_category, ''), coalesce(product_subcategory, ''),
         coalesce(product_brand, ''), coalesce(product_department, ''), coalesce(supplier_id, ''),
         coalesce(supplier_name, ''), coalesce(quantity, ''), coalesce(unit_price, ''),
         coalesce(base_price, ''), coalesce(discount_rate, ''), coalesce(discount_applied, ''),
         coalesce(total_amount, ''), coalesce(tax_rate, ''), coalesce(tax_amount, ''),
         coalesce(payment_method, ''), coalesce(sales_staff_id, ''), coalesce(sales_staff_name, ''),
         coalesce(promotion_id, ''), coalesce(promotion_name, ''))) AS _row_hash
FROM sales_feed
