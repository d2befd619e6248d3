SELECT order_date, coalesce(store_id, -1) AS store_id, count(*) AS ticket_count,
       sum(net_amount) AS net_amount, count(*) FILTER (times_sent > 1) AS corrected_tickets
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS times_sent
      FROM typed_orders WHERE error_reason = ''
      QUALIFY batch_no = max(batch_no) OVER (PARTITION BY order_id))
GROUP BY 1, 2
