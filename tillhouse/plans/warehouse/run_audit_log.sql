-- The initial load has the first id.
SELECT batch_no, row_number() OVER (ORDER BY batch_no) + 1 AS id_log, run_ts AS fecha_carga,
       'incremental_load' AS script_nombre, 'EXITO' AS estado,
       inserted + updated AS filas_procesadas,
       if(has_sales,
          format('Carga incremental finalizada. {} insertadas, {} actualizadas', inserted, updated),
          'Carga finalizada. No se detectaron ventas nuevas en el staging.') AS mensaje
FROM (SELECT batch_no, run_ts, count(*) FILTER (action LIKE 'NEW%') AS inserted,
             count(*) FILTER (action = 'UPDATE') AS updated
      FROM load_batches LEFT JOIN cdc_classify USING (batch_no) GROUP BY ALL)
JOIN (SELECT DISTINCT batch_no, has_sales FROM batch_presence) USING (batch_no)
WHERE batch_no > 0
