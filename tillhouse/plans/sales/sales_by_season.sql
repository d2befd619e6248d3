WITH lines AS (
    SELECT *, year(order_date)::int AS anio_nro,
           ['Verano', 'Otoño', 'Invierno', 'Primavera'][month(order_date) % 12 // 3 + 1]
               AS temporada
    FROM current_lines
)
SELECT c.*, trading_days, net_amount::double / trading_days AS net_per_day,
       net_amount::double / nullif(season_net, 0)::double AS season_share
FROM (SELECT anio_nro, temporada, category_id, sum(quantity) AS quantity,
             sum(net_amount) AS net_amount FROM lines GROUP BY ALL) c
JOIN (SELECT anio_nro, temporada, count(DISTINCT order_date)::int AS trading_days,
             sum(net_amount) AS season_net FROM lines GROUP BY ALL) USING (anio_nro, temporada)
