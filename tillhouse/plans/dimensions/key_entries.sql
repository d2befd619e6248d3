-- The business key that each clean row gives its source id.
SELECT 'customer' AS dimension, customer_id AS source_id, customer_code AS business_key, batch_no
FROM clean_customers
UNION ALL SELECT 'product', product_id, sku, batch_no FROM clean_products
UNION ALL SELECT 'store', store_id, store_id::text, batch_no FROM clean_stores
