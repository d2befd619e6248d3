WITH children AS (
    SELECT 'products' AS entity, batch_no, product_id AS id, MAP {'category_id': category_id} links
    FROM src_products
    UNION SELECT 'employees', batch_no, employee_id, MAP {'store_id': store_id} FROM src_employees
    UNION SELECT 'orders', batch_no, order_id,
           MAP {'store_id': store_id, 'customer_id': customer_id, 'employee_id': employee_id,
                'payment_method_id': payment_method_id, 'promotion_id': promotion_id}
    FROM src_orders
    UNION SELECT 'order_details', batch_no, order_detail_id,
           MAP {'order_id': order_id, 'product_id': product_id} FROM src_order_details
), parents AS (
    SELECT 'category_id' AS name, category_id AS link, min(batch_no) AS since
    FROM src_categories GROUP BY ALL
    UNION ALL SELECT 'store_id', store_id, min(batch_no) FROM src_stores GROUP BY ALL
    UNION ALL SELECT 'customer_id', customer_id, min(batch_no) FROM src_customers GROUP BY ALL
    UNION ALL SELECT 'employee_id', employee_id, min(batch_no) FROM src_employees GROUP BY ALL
    UNION ALL SELECT 'promotion_id', promotion_id, min(batch_no) FROM src_promotions GROUP BY ALL
    UNION ALL SELECT 'order_id', order_id, min(batch_no) FROM src_orders GROUP BY ALL
    UNION ALL SELECT 'product_id', product_id, min(batch_no) FROM src_products GROUP BY ALL
    UNION ALL SELECT 'payment_method_id', payment_method_id, min(batch_no)
    FROM src_payment_methods GROUP BY ALL
)
SELECT batch_no, entity || '.' || name AS relation, count(*) AS child_rows,
       count(*) - count(link) AS null_refs, count(*) FILTER (since > batch_no) AS early_refs,
       count(link) FILTER (since IS NULL) AS dangling_refs,
       count(DISTINCT link) FILTER (since IS NULL) AS dangling_ids
FROM (SELECT *, unnest(map_keys(links)) AS name, unnest(map_values(links)) AS link FROM children)
LEFT JOIN parents USING (name, link)
GROUP BY ALL
