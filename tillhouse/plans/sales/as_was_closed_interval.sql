SELECT order_id, coalesce(v.version, 0) AS version, store_id, order_date,
       count(v.version) OVER (PARTITION BY order_id)::int AS match_count,
       coalesce(order_date = fecha_fin, false) AS on_closing_day
FROM current_tickets
LEFT JOIN scd2_store v ON store_id = id_sucursal_bk AND v.version > 0
                      AND order_date BETWEEN fecha_inicio AND coalesce(fecha_fin, 'infinity')
