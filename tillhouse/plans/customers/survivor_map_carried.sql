WITH RECURSIVE newest AS (
    SELECT customer_id, max(batch_no) AS batch_no, arg_max(id_sobreviviente, batch_no) AS direct_id
    FROM customer_survivor_map GROUP BY customer_id
), walk AS (
    SELECT *, customer_id AS final_id, 0 AS hops FROM newest
    UNION ALL
    SELECT w.customer_id, w.batch_no, w.direct_id, n.direct_id, hops + 1
    FROM walk w JOIN newest n ON n.customer_id = final_id AND n.direct_id <> n.customer_id
)
SELECT * FROM walk QUALIFY hops = max(hops) OVER (PARTITION BY customer_id)
