SELECT batch_no, nro_ticket, min(order_detail_id) AS order_detail_id, 'INSERT' AS tipo_cambio,
       run_ts AS fecha_cambio, NULL AS hash_anterior,
       arg_min(row_hash, order_detail_id) AS hash_nuevo, count(*) AS line_count,
       'Insertadas ' || count(*) || ' líneas' AS detalle
FROM classified_sales WHERE batch_no > 0 AND action = 'NEW_TICKET'
GROUP BY batch_no, nro_ticket, run_ts
UNION ALL
SELECT batch_no, nro_ticket, order_detail_id, if(action = 'UPDATE', 'UPDATE', 'INSERT'), run_ts,
       hash_anterior, row_hash, 1,
       if(action = 'UPDATE', 'Línea corregida; neto anterior ' || net_before,
          'Nueva línea agregada a ticket existente')
FROM (SELECT *, lag(monto_neto) OVER (PARTITION BY match_key ORDER BY batch_no) AS net_before
      FROM classified_sales WHERE action <> 'AMBIGUOUS')
WHERE action IN ('NEW_LINE', 'UPDATE')
UNION ALL
SELECT batch_no, order_id, NULL, 'DELETE', run_ts, NULL, NULL, 0,
       'Ticket guardado que no figura en este lote'
FROM absent_tickets JOIN load_batches USING (batch_no) WHERE place <= 10
