WITH sent AS (
    SELECT batch_no, 'categories' AS entity FROM src_categories
    UNION ALL SELECT batch_no, 'customers' FROM src_customers
    UNION ALL SELECT batch_no, 'employees' FROM src_employees
    UNION ALL SELECT batch_no, 'order_details' FROM src_order_details
    UNION ALL SELECT batch_no, 'orders' FROM src_orders
    UNION ALL SELECT batch_no, 'payment_methods' FROM src_payment_methods
    UNION ALL SELECT batch_no, 'products' FROM src_products
    UNION ALL SELECT batch_no, 'promotions' FROM src_promotions
    UNION ALL SELECT batch_no, 'stores' FROM src_stores
)
SELECT batch_no, entity,
       (SELECT count(*) FROM sent WHERE batch_no = b.batch_no AND entity = b.entity) AS row_count,
       EXISTS (SELECT 1 FROM sent WHERE batch_no = b.batch_no AND entity = b.entity) AS present,
       (SELECT count(DISTINCT entity) FROM sent WHERE batch_no = b.batch_no)::int AS batch_entities,
       (SELECT count(*) FROM sent WHERE batch_no = b.batch_no) AS batch_rows,
       batch_no IN (SELECT batch_no FROM typed_orders WHERE error_reason = '')
       AND batch_no IN (SELECT batch_no FROM typed_lines WHERE error_reason = '') AS has_sales
FROM (SELECT batch_no, unnest(['categories', 'customers', 'employees', 'order_details', 'orders',
                               'payment_methods', 'products', 'promotions', 'stores']) AS entity
      FROM load_batches) b
