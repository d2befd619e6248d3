SELECT batch_no, order_detail_id, nro_ticket, action, hash_anterior, row_hash AS hash_nuevo
FROM classified_sales WHERE batch_no > 0
