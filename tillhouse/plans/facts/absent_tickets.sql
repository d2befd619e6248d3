-- For each batch that delivers tickets, the earlier tickets that it doesn't, numbered from lowest.
WITH tickets AS (SELECT DISTINCT batch_no, order_id FROM line_deliveries)
SELECT *, row_number() OVER (PARTITION BY batch_no ORDER BY order_id) AS place
FROM (SELECT b.batch_no, order_id
      FROM (SELECT DISTINCT batch_no FROM tickets) b JOIN tickets t ON t.batch_no < b.batch_no
      EXCEPT SELECT * FROM tickets)
