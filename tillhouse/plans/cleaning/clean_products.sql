SELECT batch_no, product_id, sku, product_name, brand,
       coalesce(if(batch_no IN (SELECT batch_no FROM src_products WHERE category_name IS NOT NULL),
                   p.category_name, c.category_name), 'Sin Categoría') AS category_name,
       unit, unit_cost, list_price, if(active_flag = 'Y', 1, 0) AS active_flag,
       run_ts AS fecha_carga
FROM typed_products p JOIN load_batches USING (batch_no)
LEFT JOIN (SELECT DISTINCT * FROM src_categories) c USING (batch_no, category_id)
WHERE error_reason = ''
