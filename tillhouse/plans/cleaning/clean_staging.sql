SELECT batch_no, table_name, count(*) AS rows_in,
       count(*) FILTER (error_reason = '' AND m.customer_id IS NULL) AS rows_clean,
       count(*) FILTER (error_reason <> '') AS rows_rejected, count(m.customer_id) AS rows_merged
FROM row_verdicts
LEFT JOIN (SELECT *, 'stg_customers' AS table_name, customer_id AS source_id
           FROM customer_survivor_map WHERE id_sobreviviente <> customer_id) m
    USING (batch_no, table_name, source_id)
GROUP BY ALL
