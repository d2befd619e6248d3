SELECT batch_no, order_detail_id,
       round(quantity::decimal(20,2) * unit_price, 2)::decimal(20,2) AS monto_bruto,
       md5(concat_ws('|', quantity, unit_price, monto_bruto, coalesce(discount_amount, 0),
                     net_amount)) AS row_hash
FROM typed_lines WHERE error_reason = ''
