-- Delivered lines with their number of copies, as read. error_reason is empty for a valid row.
SELECT *, concat_ws(' | ', if(quantity > 0, NULL, 'Cantidad<=0'),
                           if(unit_price >= 0, NULL, 'Precio<0'),
                           if(discount_pct >= 0, NULL, 'Descuento<0'),
                           if(net_amount >= 0, NULL, 'Neto<0')) AS error_reason
FROM (SELECT order_detail_id, batch_no, order_id, product_id,
         try_cast(regexp_extract(quantity, $number, 1) AS decimal(10,2)) AS quantity,
         try_cast(regexp_extract(unit_price, $number, 1) AS decimal(12,2)) AS unit_price,
         try_cast(regexp_extract(discount_pct, $number, 1) AS decimal(5,2)) AS discount_pct,
         try_cast(regexp_extract(discount_amount, $number, 1) AS decimal(12,2)) AS discount_amount,
         try_cast(regexp_extract(net_amount, $number, 1) AS decimal(12,2)) AS net_amount,
         count(*) AS copies
      FROM src_order_details GROUP BY ALL)
