-- Each line's latest row, if it and its order's are valid, with the product's latest valid row.
SELECT l.*, order_date, month_start, store_id, sku, coalesce(category_id, -1) AS category_id
FROM (SELECT * FROM typed_lines
      QUALIFY batch_no = max(batch_no) OVER (PARTITION BY order_detail_id) AND error_reason = '') l
JOIN current_tickets USING (order_id)
LEFT JOIN (SELECT * FROM typed_products WHERE error_reason = ''
           QUALIFY batch_no = max(batch_no) OVER (PARTITION BY product_id)) USING (product_id)
