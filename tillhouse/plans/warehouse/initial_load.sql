SELECT * EXCLUDE (batch_no, cliente_version, producto_version, sucursal_version)
FROM incoming_sales WHERE batch_no = 0
