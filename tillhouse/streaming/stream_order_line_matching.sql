SELECT order_detail_id, order_id, l.batch_no AS line_batch, o.batch_no AS header_batch, order_date,
       l.net_amount,
       CASE sign(o.batch_no - l.batch_no) WHEN 0 THEN 'SAME_BATCH' WHEN -1 THEN 'HEADER_EARLIER'
                                          WHEN 1 THEN 'HEADER_LATER' ELSE 'ORPHAN' END AS status
FROM (SELECT DISTINCT ON (order_detail_id) * FROM typed_lines WHERE error_reason = ''
      ORDER BY batch_no) l
LEFT JOIN (SELECT DISTINCT ON (order_id) * FROM typed_orders WHERE error_reason = ''
           ORDER BY batch_no) o USING (order_id)
