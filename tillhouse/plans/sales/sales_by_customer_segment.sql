SELECT gender, if(age >= 0, age // 10 * 10, -1)::int AS age_band, customer_type,
       count(*) AS ticket_count, count(DISTINCT customer_id) AS customers, sum(net) AS net_amount,
       sum(net)::double / count(*) AS avg_ticket
FROM (SELECT coalesce(g.gender, 'No Informado') AS gender, customer_id, net_amount AS net,
             coalesce(customer_type, 'Desconocido') AS customer_type,
             year(order_date) - year(birth_date)
             - (strftime(order_date, '%m%d') < strftime(birth_date, '%m%d'))::int AS age
      FROM current_tickets
      LEFT JOIN (SELECT c.* EXCLUDE gender, i.gender FROM current_customers c
                 JOIN infer_gender i USING (batch_no, customer_id)) g USING (customer_id))
GROUP BY ALL
