WITH rules(place, entity, id_column, name, test, reason) AS (VALUES
    (1, 'products', 'product_id', 'unit_cost', 'not negative', 'Costo<0/Nulo'),
    (2, 'products', 'product_id', 'list_price', 'not negative', 'Precio<0/Nulo'),
    (1, 'stores', 'store_id', 'surface_m2', 'positive', 'Superficie<=0/Nula'),
    (2, 'stores', 'store_id', 'opening_date', 'date or missing', 'Fecha inválida'),
    (1, 'customers', 'customer_id', 'birth_date', 'date or missing', 'Fecha inválida'),
    (1, 'customers', 'customer_id', 'registration_date', 'date or missing', 'Fecha inválida'),
    (1, 'orders', 'order_id', 'net_amount', 'not negative', 'Monto Neto<0/Nulo'),
    (2, 'orders', 'order_id', 'order_date', 'date', 'Fecha inválida'),
    (1, 'order_details', 'order_detail_id', 'quantity', 'positive', 'Cantidad<=0'),
    (2, 'order_details', 'order_detail_id', 'unit_price', 'not negative', 'Precio<0'),
    (3, 'order_details', 'order_detail_id', 'discount_pct', 'not negative', 'Descuento<0'),
    (4, 'order_details', 'order_detail_id', 'net_amount', 'not negative', 'Neto<0')
), readings AS (
    SELECT *, try_cast(regexp_extract(cell[name], $date, 1) AS date) AS as_day,
           try_cast(regexp_extract(cell[name], $number, 1) AS decimal(12,2)) AS amount,
           CASE WHEN name = 'discount_pct' THEN 1e3 WHEN test = 'positive' THEN 1e8
                ELSE 1e10 END AS top
    FROM landed_records JOIN rules ON file_name = entity || '.csv' WHERE load_type = 't'
), failures AS (
    SELECT DISTINCT file_id, record_no, drop_id, 'stg_' || entity AS table_name,
           try_cast(regexp_extract(cell[id_column], $id, 1) AS bigint) AS source_id, place, reason
    FROM readings
    WHERE CASE test WHEN 'positive' THEN amount > 0 AND amount < top
                    WHEN 'not negative' THEN amount >= 0 AND amount < top
                    WHEN 'date' THEN as_day IS NOT NULL
                    ELSE as_day IS NOT NULL
                         OR regexp_full_match(coalesce(cell[name], ''), '[[:space:]]*')
          END IS NOT TRUE
)
SELECT * EXCLUDE (place, reason), string_agg(reason, ' | ' ORDER BY place) AS error_reason
FROM failures GROUP BY ALL
