-- The fact rows that each batch brings, the initial one included.
SELECT batch_no, order_detail_id, order_id AS nro_ticket,
       strftime(order_date, '%Y%m%d')::int AS sk_tiempo,
       coalesce(codes[1], 'N/A') AS id_cliente_bk, numbers[1] AS cliente_version,
       coalesce(codes[2], 'N/A') AS id_producto_bk, numbers[2] AS producto_version,
       coalesce(codes[3]::bigint, -1) AS id_sucursal_bk, numbers[3] AS sucursal_version,
       quantity AS cantidad_vendida, unit_price AS precio_unitario,
       round(quantity::decimal(20,2) * unit_price, 2)::decimal(20,2) AS monto_bruto,
       discount_amount AS descuento_aplicado, l.net_amount AS monto_neto,
       md5(concat_ws('|', quantity, unit_price, monto_bruto, discount_amount, monto_neto)) row_hash
FROM clean_order_details l JOIN clean_orders USING (batch_no, order_id)
JOIN (SELECT batch_no, order_detail_id, list(version ORDER BY dimension) AS numbers,
             list(if(version > 0, business_key, NULL) ORDER BY dimension) AS codes
      FROM version_picks GROUP BY ALL) USING (batch_no, order_detail_id)
