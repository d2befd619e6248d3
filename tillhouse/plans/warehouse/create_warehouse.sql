SELECT 'dim_tiempo' AS table_name, count(*) AS rows_before, 0 AS rows_after
FROM dim_calendar_extended
UNION ALL SELECT 'dim_sucursal', count(*), 0 FROM scd2_store
UNION ALL SELECT 'dim_producto', count(*), 0 FROM scd2_product
UNION ALL SELECT 'dim_cliente', count(*), 0 FROM scd2_customer
UNION ALL SELECT 'fact_venta', count(*), 0 FROM incremental_load
UNION ALL SELECT 'fact_venta_changelog', count(*), count(*) FROM cdc_changelog
UNION ALL SELECT 'etl_logs', count(*), count(*) FROM load_batches WHERE batch_no > 0
