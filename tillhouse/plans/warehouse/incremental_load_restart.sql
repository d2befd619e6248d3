SELECT batch_no, if(batch_no = max(batch_no) OVER (), 2, 1) AS attempt, estado, filas_procesadas,
       customer_versions + product_versions + store_versions AS dimension_rows, fact_rows,
       net_total, changelog_rows
FROM run_audit_log JOIN warehouse_growth USING (batch_no)
UNION ALL
SELECT max(batch_no), 1, 'ERROR', 0, NULL, NULL, NULL, NULL
FROM load_batches HAVING max(batch_no) > 0
