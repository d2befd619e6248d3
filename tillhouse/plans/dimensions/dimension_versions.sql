-- The versions of all three dimensions, without the unknown members.
SELECT *, lead(opened_batch) OVER (PARTITION BY dimension, business_key ORDER BY version)
              AS closed_batch
FROM (SELECT 'customer' AS dimension, id_cliente_bk AS business_key, version, opened_batch,
             fecha_inicio, fecha_fin FROM scd2_customer
      UNION ALL SELECT 'product', id_producto_bk, version, opened_batch, fecha_inicio, fecha_fin
      FROM scd2_product
      UNION ALL SELECT 'store', id_sucursal_bk::text, version, opened_batch, fecha_inicio, fecha_fin
      FROM scd2_store)
WHERE version > 0
