SELECT product_id, batch_no, min(batch_no) OVER product AS first_batch, sku, product_name, unit,
       unit_cost, list_price, if(active_flag = 'Y', 1, 0) AS active_flag
FROM typed_products WHERE error_reason = ''
WINDOW product AS (PARTITION BY product_id)
QUALIFY batch_no = max(batch_no) OVER product
