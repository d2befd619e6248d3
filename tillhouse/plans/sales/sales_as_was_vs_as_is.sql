SELECT coalesce(was.provincia_cliente, 'Desconocido') AS province_then,
       coalesce(now.provincia_cliente, 'Desconocido') AS province_now, count(*) AS ticket_count,
       count(DISTINCT business_key) AS customers, sum(net_amount) AS net_amount
FROM current_tickets
LEFT JOIN id_dictionary_sync ON dictionary = 'dict_clientes' AND source_id = customer_id
LEFT JOIN scd2_customer now ON now.id_cliente_bk = business_key AND now.version > 0
      AND now.es_actual
LEFT JOIN scd2_customer was ON was.id_cliente_bk = business_key AND was.version > 0
      AND was.fecha_inicio <= order_date AND order_date < coalesce(was.fecha_fin, 'infinity')
GROUP BY ALL
