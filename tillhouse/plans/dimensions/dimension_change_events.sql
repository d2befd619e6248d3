WITH sent AS (
    SELECT 'customer' AS entity, customer_id AS entity_id, batch_no, error_reason,
           MAP {'city': city, 'province': province, 'region': region,
                'customer_type': customer_type} AS cells
    FROM typed_customers
    UNION ALL SELECT 'product', product_id, batch_no, error_reason,
           MAP {'unit_cost': unit_cost::text, 'list_price': list_price::text,
                'product_name': product_name, 'brand': brand, 'active_flag': active_flag}
    FROM typed_products
    UNION ALL SELECT 'store', store_id, batch_no, error_reason,
           MAP {'surface_m2': surface_m2::text, 'city': city, 'province': province,
                'store_type': store_type}
    FROM typed_stores
)
SELECT entity, entity_id, batch_no, field, lag(cell) OVER history AS old_value, cell AS new_value,
       run_ts::date AS effective_date,
       field IN ('city', 'province', 'unit_cost', 'list_price', 'surface_m2') AS tracked
FROM (SELECT *, unnest(map_keys(cells)) AS field, unnest(map_values(cells)) AS cell
      FROM sent WHERE error_reason = '')
JOIN load_batches USING (batch_no)
WINDOW history AS (PARTITION BY entity, entity_id, field ORDER BY batch_no)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM (cell)
