-- Delivered orders, repeats once, with values as read. error_reason is empty for a valid row.
SELECT *, concat_ws(' | ', if(net_amount >= 0, NULL, 'Monto Neto<0/Nulo'),
                           if(order_date IS NULL, 'Fecha inválida', NULL)) AS error_reason
FROM (SELECT DISTINCT * REPLACE (
         try_cast(regexp_extract(order_date, $date, 1) AS date) AS order_date,
         try_cast(regexp_extract(discount_amount, $number, 1) AS decimal(12,2)) AS discount_amount,
         try_cast(regexp_extract(net_amount, $number, 1) AS decimal(12,2)) AS net_amount)
      FROM src_orders)
