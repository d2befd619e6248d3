WITH opening AS (
    SELECT *, run_ts::date AS run_date
    FROM typed_customers JOIN load_batches USING (batch_no) WHERE error_reason = ''
    WINDOW sent AS (PARTITION BY customer_id ORDER BY batch_no)
    QUALIFY row_number() OVER sent = 1 OR city IS DISTINCT FROM (lag(city) OVER sent)
         OR province IS DISTINCT FROM (lag(province) OVER sent)
)
SELECT customer_id, row_number() OVER history::int AS version, batch_no AS opened_batch, city,
       province,
       if(row_number() OVER history = 1, coalesce(registration_date, DATE '1900-01-01'), run_date)
           AS fecha_inicio,
       lead(run_date) OVER history AS fecha_fin, lead(run_date) OVER history IS NULL AS es_actual
FROM opening WINDOW history AS (PARTITION BY customer_id ORDER BY batch_no)
