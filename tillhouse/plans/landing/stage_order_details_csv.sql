SELECT file_id, record_no,
  try_cast(regexp_extract(cell['order_detail_id'], $id, 1) AS bigint) AS order_detail_id,
  try_cast(regexp_extract(cell['order_id'], $id, 1) AS bigint) AS order_id,
  try_cast(regexp_extract(cell['product_id'], $id, 1) AS bigint) AS product_id,
  try_cast(regexp_extract(cell['quantity'], $number, 1) AS decimal(10,2)) AS quantity,
  try_cast(regexp_extract(cell['unit_price'], $number, 1) AS decimal(12,2)) AS unit_price,
  try_cast(regexp_extract(cell['discount_pct'], $number, 1) AS decimal(5,2)) AS discount_pct,
  try_cast(regexp_extract(cell['gross_amount'], $number, 1) AS decimal(12,2)) AS gross_amount,
  try_cast(regexp_extract(cell['discount_amount'], $number, 1) AS decimal(12,2)) AS discount_amount,
  try_cast(regexp_extract(cell['net_amount'], $number, 1) AS decimal(12,2)) AS net_amount
FROM landed_records WHERE file_name = 'order_details.csv'
