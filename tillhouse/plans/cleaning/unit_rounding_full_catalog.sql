SELECT *, quantity <> quantity_sent AS rounded
FROM (SELECT l.batch_no, order_detail_id, unit, l.quantity::decimal(12,2) AS quantity_sent,
             if(unit ILIKE '%kg%', l.quantity, ceil(l.quantity))::decimal(12,2) AS quantity
      FROM typed_lines l
      ASOF LEFT JOIN typed_products p ON l.product_id = p.product_id AND l.batch_no >= p.batch_no
      WHERE l.error_reason = '')
