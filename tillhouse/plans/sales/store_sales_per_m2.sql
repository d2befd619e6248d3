SELECT store_id, version, month_start, superficie_m2, count(*) AS ticket_count,
       sum(t.net_amount) AS net_amount,
       sum(t.net_amount)::double / superficie_m2::double AS net_per_m2
FROM current_tickets t JOIN scd2_store ON store_id = id_sucursal_bk AND version > 0
WHERE fecha_inicio <= order_date AND order_date < coalesce(fecha_fin, 'infinity')
GROUP BY 1, 2, 3, 4
