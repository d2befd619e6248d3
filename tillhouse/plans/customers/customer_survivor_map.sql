SELECT batch_no, customer_id,
       first(customer_id) OVER (person ORDER BY birth_date NULLS LAST, customer_id)
           AS id_sobreviviente,
       count(*) OVER person AS group_size
FROM typed_customers WHERE error_reason = ''
WINDOW person AS (PARTITION BY batch_no, customer_name, city, province)
