SELECT batch_no, customer_id, customer_code, customer_name, g.gender, birth_date, city, province,
       customer_type,
       if(first_purchase < registration_date, first_purchase, registration_date)
           AS registration_date
FROM typed_customers JOIN infer_gender g USING (batch_no, customer_id)
JOIN (SELECT batch_no, id_sobreviviente AS customer_id, min(order_date) AS first_purchase
      FROM customer_survivor_map LEFT JOIN typed_orders USING (batch_no, customer_id)
      GROUP BY 1, 2) USING (batch_no, customer_id)
