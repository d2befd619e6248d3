SELECT batch_no, order_id, order_date, o.customer_id AS source_customer_id,
       coalesce(id_sobreviviente, o.customer_id) AS customer_id, store_id, net_amount
FROM typed_orders o LEFT JOIN customer_survivor_map USING (batch_no, customer_id)
WHERE error_reason = ''
