SELECT o.*, run_ts AS fecha_rechazo
FROM (SELECT batch_no, 'clean_orders' AS tabla_origen, order_id AS identificador,
             'orden sin detalle' AS razon_rechazo
      FROM clean_orders ANTI JOIN clean_order_details USING (batch_no, order_id)
      UNION ALL
      SELECT batch_no, 'clean_order_details', order_detail_id, 'detalle sin orden'
      FROM clean_order_details ANTI JOIN clean_orders USING (batch_no, order_id)) o
JOIN load_batches USING (batch_no)
