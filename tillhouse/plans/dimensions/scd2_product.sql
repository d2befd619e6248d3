WITH RECURSIVE sent AS (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY batch_no) AS step,
           regexp_replace(category_name, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS category
    FROM (SELECT * FROM clean_products WHERE sku IS NOT NULL
          QUALIFY product_id = max(product_id) OVER (PARTITION BY batch_no, sku))
), in_force AS (
    SELECT sku, step, step AS opening_step FROM sent WHERE step = 1
    UNION ALL
    SELECT f.sku, n.step,
           if(abs(n.unit_cost - v.unit_cost) > 0.01 OR abs(n.list_price - v.list_price) > 0.01
              OR n.category <> v.category, n.step, opening_step)
    FROM in_force f JOIN sent v ON v.sku = f.sku AND v.step = opening_step
    JOIN sent n ON n.sku = f.sku AND n.step = f.step + 1
)
SELECT sku AS id_producto_bk, row_number() OVER history::int AS version, batch_no AS opened_batch,
       product_name AS producto_nombre, brand AS marca_nombre,
       if(batch_no = 0, category_name, category) AS categoria_nombre,
       unit_cost AS costo_unidad, list_price AS precio_lista,
       if(batch_no = 0, DATE '1900-01-01', fecha_carga::date) AS fecha_inicio,
       lead(fecha_carga::date) OVER history AS fecha_fin,
       lead(fecha_carga) OVER history IS NULL AS es_actual
FROM sent JOIN in_force USING (sku, step) WHERE step = opening_step
WINDOW history AS (PARTITION BY sku ORDER BY batch_no)
UNION ALL
SELECT 'N/A', 0, 0, 'Desconocido', 'Desconocido', 'Desconocido', 0, 0, DATE '1900-01-01', NULL, true
