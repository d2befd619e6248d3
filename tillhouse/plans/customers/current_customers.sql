-- Each customer's latest valid row.
SELECT * FROM typed_customers WHERE error_reason = ''
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY customer_id)
