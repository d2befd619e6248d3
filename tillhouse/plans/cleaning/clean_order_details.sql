SELECT batch_no, order_detail_id, order_id, product_id,
       if(unit ILIKE '%kg%' OR batch_no NOT IN (SELECT batch_no FROM src_products),
          quantity, ceil(quantity))::decimal(12,2) AS quantity,
       unit_price, discount_pct, coalesce(discount_amount, 0) AS discount_amount, net_amount
FROM typed_lines l LEFT JOIN typed_products USING (batch_no, product_id)
WHERE l.error_reason = ''
