SELECT t.store_id, employee_id, employee_name, role, e.store_id = t.store_id AS home_store,
       count(*) AS ticket_count, count(DISTINCT order_date) AS days_worked,
       sum(t.net_amount) AS net_amount,
       rank() OVER (PARTITION BY t.store_id ORDER BY sum(t.net_amount) DESC) AS sales_rank
FROM current_tickets t
LEFT JOIN (SELECT DISTINCT ON (employee_id) * FROM src_employees ORDER BY batch_no DESC) e
    USING (employee_id)
WHERE t.store_id IS NOT NULL AND employee_id IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
