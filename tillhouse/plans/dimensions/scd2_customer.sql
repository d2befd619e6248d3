WITH sent AS (
    SELECT customer_code AS id_cliente_bk, batch_no AS opened_batch, gender AS genero,
           age_calendar AS edad, customer_type AS tipo_cliente,
           coalesce(city, 'No Informado') AS ciudad_cliente,
           coalesce(province, 'No Informado') AS provincia_cliente,
           coalesce(registration_date, DATE '1900-01-01') AS since, run_ts::date AS run_date
    FROM clean_customers JOIN customer_age_methods USING (batch_no, customer_id)
    JOIN load_batches USING (batch_no)
    WHERE customer_code IS NOT NULL
    QUALIFY customer_id = max(customer_id) OVER (PARTITION BY batch_no, customer_code)
), opening AS (
    SELECT * FROM sent
    QUALIFY [ciudad_cliente, provincia_cliente] IS DISTINCT FROM (
        lag([ciudad_cliente, provincia_cliente])
        OVER (PARTITION BY id_cliente_bk ORDER BY opened_batch))
)
SELECT id_cliente_bk, row_number() OVER history::int AS version, opened_batch, genero, edad,
       tipo_cliente, ciudad_cliente, provincia_cliente,
       if(row_number() OVER history = 1, since, run_date) AS fecha_inicio,
       lead(run_date) OVER history AS fecha_fin, lead(run_date) OVER history IS NULL AS es_actual
FROM opening WINDOW history AS (PARTITION BY id_cliente_bk ORDER BY opened_batch)
UNION ALL
SELECT 'N/A', 0, 0, 'No Informado', NULL, 'Desconocido', 'Desconocido', 'Desconocido',
       DATE '1900-01-01', NULL, true
