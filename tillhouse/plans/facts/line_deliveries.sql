-- Valid lines with the valid header of their own batch.
SELECT l.*, order_date, customer_id, store_id
FROM typed_lines l JOIN typed_orders o USING (batch_no, order_id)
WHERE l.error_reason = '' AND o.error_reason = ''
