SELECT batch_no, if(error_reason = '', 'OK', error_reason) AS outcome, count(*) AS line_count,
       coalesce(sum(net_amount), 0) AS net_total
FROM typed_lines GROUP BY ALL
