SELECT month_end, provincia_cliente, count(*) AS customers,
       count(*) FILTER (version > 1) AS moved_customers
FROM (SELECT last_day(unnest(generate_series(date_trunc('month', min(run_ts)), max(run_ts),
                                             INTERVAL 1 MONTH))) AS month_end
      FROM load_batches)
JOIN scd2_customer ON fecha_inicio <= month_end AND month_end < coalesce(fecha_fin, 'infinity')
WHERE version > 0 GROUP BY ALL
