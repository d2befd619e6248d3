WITH sent AS (
    SELECT *, coalesce(active_flag = 'Y', false) AS active,
           to_json((active, product_name, brand, unit_cost, list_price))::text AS state,
           run_ts::date AS run_date
    FROM typed_products JOIN load_batches USING (batch_no) WHERE error_reason = ''
), opening AS (
    SELECT * FROM sent
    QUALIFY active AND state <> lag(state, 1, '') OVER (PARTITION BY product_id ORDER BY batch_no)
)
SELECT o.product_id,
       row_number() OVER (PARTITION BY o.product_id ORDER BY o.batch_no)::int AS version,
       o.product_name, o.brand, o.unit_cost, o.list_price,
       if(o.batch_no = 0, DATE '1900-01-01', o.run_date) AS fecha_inicio, c.run_date AS fecha_fin,
       c.run_date IS NULL AS es_actual,
       CASE c.active WHEN true THEN 'UPDATE' WHEN false THEN 'DEACTIVATE' END AS closed_by
FROM opening o
LEFT JOIN LATERAL (SELECT * FROM sent s
                   WHERE s.product_id = o.product_id AND s.batch_no > o.batch_no
                     AND s.state <> o.state
                   ORDER BY s.batch_no LIMIT 1) c ON true
