SELECT batch_no,
       CASE WHEN copy_no > 0 THEN 'REPEAT' WHEN l.error_reason <> '' THEN 'REJECTED'
            WHEN o.error_reason IS NULL THEN 'NO_HEADER'
            WHEN o.error_reason <> '' THEN 'HEADER_REJECTED' ELSE 'ACCEPTED' END AS fate,
       count(*) AS line_count, count(DISTINCT order_id) AS tickets,
       coalesce(sum(l.net_amount), 0) AS net_total
FROM (SELECT *, unnest(range(copies)) AS copy_no FROM typed_lines) l
LEFT JOIN typed_orders o USING (batch_no, order_id)
GROUP BY ALL
