WITH sent AS (
    SELECT 'customers' AS entity, customer_id AS id, customer_code AS code, batch_no
    FROM src_customers
    UNION ALL SELECT 'products', product_id, sku, batch_no FROM src_products
    UNION ALL SELECT 'orders', order_id, order_number, batch_no FROM src_orders
)
SELECT entity, 'SHARED_KEY' AS problem, code AS offender, count(DISTINCT id) AS partners,
       min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM sent WHERE code IS NOT NULL GROUP BY ALL HAVING count(DISTINCT id) > 1
UNION ALL
SELECT entity, 'CHANGED_KEY', id::text, count(DISTINCT code), min(batch_no), max(batch_no)
FROM sent WHERE code IS NOT NULL GROUP BY ALL HAVING count(DISTINCT code) > 1
