-- Clean lines whose quantity follows the units of all deliveries so far.
SELECT l.* REPLACE (u.quantity AS quantity)
FROM clean_order_details l JOIN unit_rounding_full_catalog u USING (batch_no, order_detail_id)
