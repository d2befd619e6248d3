WITH newest_keys AS (
    SELECT * FROM key_entries
    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY dimension, source_id)
), picks AS (
    SELECT p.batch_no AS inserted_batch, order_detail_id, p.dimension,
           {code: if(p.version > 0, p.business_key, NULL), number: p.version} AS present,
           if(v.version > 0, {code: v.business_key, number: v.version}, present) AS target
    FROM version_picks p
    LEFT JOIN newest_keys e ON (e.dimension, e.source_id) = (p.dimension, p.source_id)
    LEFT JOIN dimension_versions v
        ON p.version = 0 AND v.dimension = p.dimension AND v.business_key = e.business_key
       AND fecha_inicio <= order_date AND order_date < coalesce(fecha_fin, 'infinity')
), judged AS (
    SELECT *, CASE WHEN present = target THEN 'UNCHANGED'
                   WHEN count(DISTINCT present) OVER (PARTITION BY nro_ticket, target) > 1
                       THEN 'CONFLICT'
                   ELSE 'REPAIRED' END AS outcome,
           if(outcome = 'REPAIRED', target, present) AS final
    FROM incremental_load
    JOIN (SELECT inserted_batch, order_detail_id, list(present ORDER BY dimension) AS present,
                 list(target ORDER BY dimension) AS target
          FROM picks GROUP BY ALL) USING (inserted_batch, order_detail_id)
)
SELECT order_detail_id, inserted_batch, nro_ticket, sk_tiempo,
       coalesce(final[1].code, 'N/A') AS id_cliente_bk, final[1].number AS cliente_version,
       coalesce(final[2].code, 'N/A') AS id_producto_bk, final[2].number AS producto_version,
       coalesce(final[3].code::bigint, -1) AS id_sucursal_bk, final[3].number AS sucursal_version,
       cantidad_vendida, precio_unitario, monto_bruto, descuento_aplicado, monto_neto, row_hash,
       if(outcome = 'REPAIRED', (SELECT max(run_ts) FROM load_batches) + INTERVAL 1 DAY,
          last_updated) AS last_updated,
       outcome
FROM judged
