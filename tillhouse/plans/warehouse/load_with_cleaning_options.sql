-- orders_of_final_survivors stands in for clean_orders.
-- lines_by_full_catalog stands in for clean_order_details.
-- infer_gender_first_name stands in for infer_gender.
SELECT f.*, genero
FROM incremental_load f
JOIN scd2_customer c ON c.id_cliente_bk = f.id_cliente_bk AND c.version = cliente_version
