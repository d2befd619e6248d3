-- Clean orders whose customers follow all merges up to the order's batch.
WITH RECURSIVE pointers AS (
    SELECT b.batch_no, customer_id, arg_max(id_sobreviviente, m.batch_no) AS target
    FROM load_batches b JOIN customer_survivor_map m ON m.batch_no <= b.batch_no
    GROUP BY ALL HAVING target <> customer_id
), walk AS (
    SELECT *, 1 AS hops FROM pointers
    UNION ALL
    SELECT w.batch_no, w.customer_id, p.target, hops + 1
    FROM walk w JOIN pointers p ON p.batch_no = w.batch_no AND p.customer_id = w.target
)
SELECT o.* REPLACE (coalesce(final_id, source_customer_id) AS customer_id)
FROM clean_orders o
LEFT JOIN (SELECT batch_no, customer_id AS source_customer_id, arg_max(target, hops) AS final_id
           FROM walk GROUP BY ALL) USING (batch_no, source_customer_id)
