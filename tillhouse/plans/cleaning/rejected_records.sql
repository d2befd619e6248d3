WITH originals AS (
    SELECT DISTINCT 'stg_products' AS table_name, batch_no, product_id AS source_id,
           to_json(struct_pack(*COLUMNS(* EXCLUDE batch_no)))::text AS raw_data FROM src_products
    UNION SELECT 'stg_stores', batch_no, store_id,
           to_json(struct_pack(*COLUMNS(* EXCLUDE batch_no)))::text FROM src_stores
    UNION SELECT 'stg_customers', batch_no, customer_id,
           to_json(struct_pack(*COLUMNS(* EXCLUDE batch_no)))::text FROM src_customers
    UNION SELECT 'stg_orders', batch_no, order_id,
           to_json(struct_pack(*COLUMNS(* EXCLUDE batch_no)))::text FROM src_orders
    UNION SELECT 'stg_order_details', batch_no, order_detail_id,
           to_json(struct_pack(*COLUMNS(* EXCLUDE batch_no)))::text FROM src_order_details
)
SELECT table_name, batch_no, source_id, error_reason, raw_data, run_ts AS rejection_time
FROM row_verdicts JOIN originals USING (table_name, batch_no, source_id)
JOIN load_batches USING (batch_no)
WHERE error_reason <> ''
