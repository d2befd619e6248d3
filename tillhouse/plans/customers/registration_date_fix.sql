SELECT customer_id, registration_date, min(order_date) AS corrected_date,
       (registration_date - min(order_date))::int AS days_early,
       count(*) FILTER (order_date < registration_date) AS early_orders
FROM current_customers
JOIN (SELECT * FROM typed_orders QUALIFY batch_no = max(batch_no) OVER (PARTITION BY order_id))
USING (customer_id)
GROUP BY 1, 2 HAVING min(order_date) < registration_date
