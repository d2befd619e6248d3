-- Incoming fact rows with their action, by walking each match key through its batches in turn.
WITH RECURSIVE keyed AS (
    SELECT *, batch_no = min(batch_no) OVER (PARTITION BY nro_ticket) AS is_new,
           dense_rank() OVER (ORDER BY nro_ticket, id_cliente_bk, cliente_version, id_producto_bk,
                              producto_version, id_sucursal_bk, sucursal_version) AS match_key
    FROM incoming_sales
), steps AS (
    SELECT match_key, batch_no, is_new, count(*) AS sent, min(row_hash) AS sent_hash,
           row_number() OVER (PARTITION BY match_key ORDER BY batch_no) AS step
    FROM keyed GROUP BY 1, 2, 3
), walk AS (
    SELECT DISTINCT match_key, 0::bigint AS step, NULL::bigint AS batch_no, NULL::text AS action,
           NULL::text AS hash_anterior, 0::bigint AS held, NULL::text AS held_hash
    FROM steps
    UNION ALL
    SELECT match_key, step, batch_no, verdict,
           if(verdict IN ('UPDATE', 'UNCHANGED'), held_hash, NULL),
           held + if(verdict LIKE 'NEW%', sent, 0), if(verdict = 'AMBIGUOUS', held_hash, sent_hash)
    FROM (SELECT s.*, held, held_hash,
                 CASE WHEN is_new THEN 'NEW_TICKET' WHEN sent > 1 OR held > 1 THEN 'AMBIGUOUS'
                      WHEN held = 0 THEN 'NEW_LINE' WHEN held_hash = sent_hash THEN 'UNCHANGED'
                      ELSE 'UPDATE' END AS verdict
          FROM walk w JOIN steps s ON s.match_key = w.match_key AND s.step = w.step + 1)
)
SELECT keyed.*, action, hash_anterior, run_ts
FROM keyed JOIN walk USING (match_key, batch_no) JOIN load_batches USING (batch_no)
