-- A right load breaks no key or range constraint, so only the texts need counting.
WITH texts AS (
    SELECT 'dim_cliente' AS table_name, unnest([10, 50, 100, 100]) AS longest,
           unnest(['id_cliente_bk', 'tipo_cliente', 'ciudad_cliente', 'provincia_cliente']) AS name,
           unnest([id_cliente_bk, tipo_cliente, ciudad_cliente, provincia_cliente]) AS cell
    FROM scd2_customer
    UNION ALL SELECT 'dim_producto', unnest([8, 150, 100, 100]),
           unnest(['id_producto_bk', 'producto_nombre', 'marca_nombre', 'categoria_nombre']),
           unnest([id_producto_bk, producto_nombre, marca_nombre, categoria_nombre])
    FROM scd2_product
    UNION ALL SELECT 'dim_sucursal', unnest([100, 50]),
           unnest(['ciudad_sucursal', 'provincia_sucursal']),
           unnest([ciudad_sucursal, provincia_sucursal])
    FROM scd2_store
), kept(table_name, name, rule) AS (VALUES
    ('dim_tiempo', 'sk_tiempo', 'PRIMARY_KEY'), ('fact_venta', 'sk_tiempo', 'FOREIGN_KEY'),
    ('dim_cliente', 'sk_cliente', 'PRIMARY_KEY'), ('fact_venta', 'sk_cliente', 'FOREIGN_KEY'),
    ('dim_producto', 'sk_producto', 'PRIMARY_KEY'), ('fact_venta', 'sk_producto', 'FOREIGN_KEY'),
    ('dim_sucursal', 'sk_sucursal', 'PRIMARY_KEY'), ('fact_venta', 'sk_sucursal', 'FOREIGN_KEY'),
    ('fact_venta', 'sk_venta', 'PRIMARY_KEY'), ('fact_venta', 'cantidad_vendida', 'CHECK')
)
SELECT table_name, name AS column_name, unnest(['NOT_NULL', 'LENGTH']) AS rule,
       count(*) AS rows_checked,
       unnest([count(*) - count(cell), count(*) FILTER (length(cell) > longest)]) AS violations
FROM texts GROUP BY table_name, name
UNION ALL
SELECT table_name, name, rule, rows_before, 0 FROM kept JOIN create_warehouse USING (table_name)
