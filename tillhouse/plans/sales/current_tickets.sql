-- Each order's latest row, if that row is valid.
SELECT *, date_trunc('month', order_date)::date AS month_start FROM typed_orders
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY order_id) AND error_reason = ''
