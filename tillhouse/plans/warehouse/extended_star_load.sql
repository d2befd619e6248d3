WITH employees AS (
    SELECT DISTINCT ON (employee_id) *, min(batch_no) OVER (PARTITION BY employee_id) AS since
    FROM src_employees ORDER BY batch_no DESC
), methods AS (
    SELECT DISTINCT ON (payment_method_id) *,
           min(batch_no) OVER (PARTITION BY payment_method_id) AS since
    FROM src_payment_methods ORDER BY batch_no DESC
), promotions AS (
    SELECT DISTINCT ON (promotion_id) *, min(batch_no) OVER (PARTITION BY promotion_id) AS since
    FROM src_promotions ORDER BY batch_no DESC
)
SELECT order_detail_id, inserted_batch, nro_ticket, sk_tiempo, monto_neto,
       coalesce(e.employee_id, -1) AS employee_id,
       if(e.since IS NULL, 'Desconocido', employee_name) AS employee_name, role,
       coalesce(m.payment_method_id, -1) AS payment_method_id,
       if(m.since IS NULL, 'Desconocido', payment_method_name) AS payment_method_name,
       coalesce(p.promotion_id, -1) AS promotion_id,
       if(p.since IS NULL, 'Desconocido', promotion_name) AS promotion_name,
       try_cast(regexp_extract(p.discount_pct, $number, 1) AS decimal(5,2)) AS promotion_pct
FROM incremental_load JOIN typed_orders o ON order_id = nro_ticket AND o.batch_no = inserted_batch
LEFT JOIN employees e ON e.employee_id = o.employee_id AND e.since <= inserted_batch
LEFT JOIN methods m ON m.payment_method_id = o.payment_method_id AND m.since <= inserted_batch
LEFT JOIN promotions p ON p.promotion_id = o.promotion_id AND p.since <= inserted_batch
