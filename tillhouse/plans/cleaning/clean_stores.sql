SELECT batch_no, store_id, surface_m2, city, province, opening_date, run_ts AS fecha_carga
FROM typed_stores JOIN load_batches USING (batch_no) WHERE error_reason = ''
