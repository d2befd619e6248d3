-- For each sale and dimension: its source id, its key after the batch, and the version it gets.
WITH sales AS (
    SELECT batch_no, order_detail_id, order_date, l.net_amount,
           unnest(['customer', 'product', 'store']) AS dimension,
           unnest([customer_id, product_id, store_id]) AS source_id
    FROM clean_order_details l JOIN clean_orders USING (batch_no, order_id)
), standing AS (
    SELECT v.* REPLACE (if(closed_batch <= batch_no, fecha_fin, 'infinity') AS fecha_fin), batch_no
    FROM dimension_versions v JOIN load_batches ON opened_batch <= batch_no
)
SELECT s.*, e.business_key,
       coalesce(max(version) FILTER (
           s.batch_no = 0 OR fecha_inicio <= order_date AND order_date < fecha_fin), 0) AS version
FROM sales s
ASOF LEFT JOIN key_entries e
    ON e.dimension = s.dimension AND e.source_id = s.source_id AND s.batch_no >= e.batch_no
LEFT JOIN standing v
    ON v.dimension = s.dimension AND v.business_key = e.business_key AND v.batch_no = s.batch_no
GROUP BY ALL
