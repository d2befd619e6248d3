SELECT f.order_detail_id, f.batch_no AS inserted_batch, f.nro_ticket, f.sk_tiempo,
       f.id_cliente_bk, f.cliente_version, f.id_producto_bk, f.producto_version,
       f.id_sucursal_bk, f.sucursal_version, v.cantidad_vendida, v.precio_unitario, v.monto_bruto,
       v.descuento_aplicado, v.monto_neto, v.row_hash, v.run_ts AS last_updated
FROM classified_sales f JOIN classified_sales v USING (match_key)
WHERE f.action LIKE 'NEW%'
  AND (v.action = 'UPDATE' OR v.batch_no = f.batch_no AND v.order_detail_id = f.order_detail_id)
QUALIFY v.batch_no = max(v.batch_no) OVER (PARTITION BY f.order_detail_id, f.batch_no)
