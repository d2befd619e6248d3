-- Delivered products, repeats once, with amounts as read. error_reason is empty for a valid row.
SELECT *, concat_ws(' | ', if(unit_cost >= 0, NULL, 'Costo<0/Nulo'),
                           if(list_price >= 0, NULL, 'Precio<0/Nulo')) AS error_reason
FROM (SELECT DISTINCT * REPLACE (
             try_cast(regexp_extract(unit_cost, $number, 1) AS decimal(12,2)) AS unit_cost,
             try_cast(regexp_extract(list_price, $number, 1) AS decimal(12,2)) AS list_price)
      FROM src_products)
