SELECT * FROM incoming_sales WHERE batch_no > 0
