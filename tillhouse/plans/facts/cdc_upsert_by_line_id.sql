WITH sent AS (
    SELECT order_detail_id, order_id, order_date, customer_id, store_id, product_id, quantity,
           unit_price, coalesce(discount_amount, 0) AS discount_amount, net_amount, batch_no
    FROM line_deliveries
), changed AS (
    SELECT * FROM (SELECT *, to_json(struct_pack(*COLUMNS(* EXCLUDE batch_no)))::text AS state
                   FROM sent)
    QUALIFY state <> lag(state, 1, '') OVER (PARTITION BY order_detail_id ORDER BY batch_no)
)
SELECT * EXCLUDE (batch_no, state), min(batch_no) OVER line AS inserted_batch,
       batch_no AS changed_batch, (count(*) OVER line - 1)::int AS update_count
FROM changed WINDOW line AS (PARTITION BY order_detail_id)
QUALIFY batch_no = max(batch_no) OVER line
