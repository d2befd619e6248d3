-- The error_reason of every row of the five validated entities.
SELECT 'stg_products' AS table_name, batch_no, product_id AS source_id, error_reason
FROM typed_products
UNION ALL SELECT 'stg_stores', batch_no, store_id, error_reason FROM typed_stores
UNION ALL SELECT 'stg_customers', batch_no, customer_id, error_reason FROM typed_customers
UNION ALL SELECT 'stg_orders', batch_no, order_id, error_reason FROM typed_orders
UNION ALL SELECT 'stg_order_details', batch_no, order_detail_id, error_reason FROM typed_lines
