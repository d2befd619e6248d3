SELECT batch_no, order_id, o.net_amount AS header_net,
       coalesce(sum(l.net_amount) FILTER (l.error_reason = ''), 0) AS lines_net,
       header_net - lines_net AS difference,
       count(*) FILTER (l.error_reason = '') AS valid_lines,
       count(*) FILTER (l.error_reason <> '') AS rejected_lines
FROM typed_orders o JOIN typed_lines l USING (batch_no, order_id)
WHERE o.error_reason = ''
GROUP BY 1, 2, 3 HAVING abs(difference) > 0.01
