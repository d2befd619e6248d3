WITH needed AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::date AS d,
           0 AS batch_no
    FROM typed_orders WHERE error_reason = '' AND batch_no = 0
    UNION ALL SELECT order_date, batch_no FROM line_deliveries
)
SELECT strftime(d, '%Y%m%d')::int AS sk_tiempo, d AS fecha_completa, day(d)::int AS dia_nro,
       month(d)::int AS mes_nro, year(d)::int AS anio_nro,
       ['Verano', 'Otoño', 'Invierno', 'Primavera'][month(d) % 12 // 3 + 1] AS temporada,
       min(batch_no) AS added_batch
FROM needed GROUP BY d
