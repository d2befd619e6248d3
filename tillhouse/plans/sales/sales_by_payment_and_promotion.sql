SELECT month_start, coalesce(m.id, -1) AS payment_method_id, coalesce(p.id, -1) AS promotion_id,
       coalesce(m.name, 'Desconocido') AS payment_method_name,
       coalesce(p.name, 'Desconocido') AS promotion_name,
       count(*) AS ticket_count, sum(t.net_amount) AS net_amount,
       coalesce(sum(t.discount_amount), 0) AS discount_amount,
       sum(t.net_amount)::double
       / nullif(sum(sum(t.net_amount)) OVER (PARTITION BY month_start), 0)::double AS month_share
FROM current_tickets t
LEFT JOIN (SELECT payment_method_id AS id, last(payment_method_name ORDER BY batch_no) AS name
           FROM src_payment_methods WHERE id <> -1 GROUP BY ALL) m ON m.id = t.payment_method_id
LEFT JOIN (SELECT promotion_id AS id, last(promotion_name ORDER BY batch_no) AS name
           FROM src_promotions WHERE id <> -1 GROUP BY ALL) p ON p.id = t.promotion_id
GROUP BY 1, 2, 3, 4, 5
