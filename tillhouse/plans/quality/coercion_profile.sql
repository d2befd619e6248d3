WITH sent AS (
    SELECT DISTINCT 'src_products' AS table_name, batch_no, product_id AS id,
           MAP {'unit_cost': unit_cost, 'list_price': list_price} AS cells FROM src_products
    UNION SELECT 'src_stores', batch_no, store_id,
           MAP {'surface_m2': surface_m2, 'opening_date': opening_date} FROM src_stores
    UNION SELECT 'src_customers', batch_no, customer_id,
           MAP {'birth_date': birth_date, 'registration_date': registration_date} FROM src_customers
    UNION SELECT 'src_orders', batch_no, order_id,
           MAP {'order_date': order_date, 'net_amount': net_amount} FROM src_orders
    UNION SELECT 'src_order_details', batch_no, order_detail_id,
           MAP {'quantity': quantity, 'unit_price': unit_price, 'discount_pct': discount_pct,
                'discount_amount': discount_amount, 'net_amount': net_amount} FROM src_order_details
), readings AS (
    SELECT *, regexp_full_match(coalesce(cell, ''), '[[:space:]]*') AS is_missing,
           if(column_name LIKE '%date',
              try_cast(regexp_extract(cell, $date, 1) AS date), NULL) AS d,
           try_cast(regexp_extract(cell, $number, 1) AS decimal(12,2)) AS wide,
           if(abs(wide) < CASE WHEN column_name LIKE '%date' THEN 0
                               WHEN column_name IN ('quantity', 'surface_m2') THEN 1e8
                               WHEN column_name = 'discount_pct' THEN 1e3 ELSE 1e10 END,
              wide, NULL) AS n
    FROM (SELECT *, unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS cell
          FROM sent)
)
SELECT batch_no, table_name, column_name, count(*) AS row_count,
       count(*) FILTER (is_missing) AS missing_count,
       count(*) FILTER (NOT is_missing AND d IS NULL AND n IS NULL) AS malformed_count,
       count(d) + count(n) AS readable_count,
       coalesce(min(d)::text, min(n)::text) AS min_value,
       coalesce(max(d)::text, max(n)::text) AS max_value
FROM readings GROUP BY ALL
