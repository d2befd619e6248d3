SELECT * FROM incoming_sales WHERE cantidad_vendida < 1e8 AND monto_bruto < 10000000000
