SELECT batch_no, coalesce(unit ILIKE '%kg%', false) AS weighed, count(*) AS rounded_lines,
       sum(l.quantity - quantity_sent) AS added_quantity,
       sum(round(l.quantity::decimal(20,2) * unit_price, 2)
           - round(quantity_sent::decimal(20,2) * unit_price, 2)) AS added_gross
FROM clean_order_details l JOIN unit_rounding_full_catalog USING (batch_no, order_detail_id)
WHERE l.quantity <> quantity_sent GROUP BY ALL
