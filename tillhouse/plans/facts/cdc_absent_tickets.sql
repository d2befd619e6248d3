WITH tickets AS (
    SELECT DISTINCT batch_no, order_id, min(batch_no) OVER (PARTITION BY order_id) AS since
    FROM line_deliveries
)
SELECT * FROM (SELECT batch_no FROM load_batches WHERE batch_no > 0) b,
LATERAL (SELECT count(DISTINCT order_id) FILTER (since < b.batch_no) AS warehouse_tickets,
                count(DISTINCT order_id) FILTER (since = b.batch_no) AS new_tickets,
                count(*) FILTER (t.batch_no = b.batch_no AND since < b.batch_no) AS resent_tickets
         FROM tickets t),
LATERAL (SELECT count(*) AS absent_tickets, count(*) FILTER (place <= 10)::int AS logged_tickets,
                min(order_id) AS first_absent, max(order_id) FILTER (place <= 10) AS last_logged
         FROM absent_tickets a WHERE a.batch_no = b.batch_no)
