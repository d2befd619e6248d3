WITH opening AS (
    SELECT * FROM clean_stores
    WINDOW sent AS (PARTITION BY store_id ORDER BY batch_no)
    QUALIFY surface_m2 IS DISTINCT FROM (lag(surface_m2) OVER sent)
         OR city IS DISTINCT FROM (lag(city) OVER sent)
         OR province IS DISTINCT FROM (lag(province) OVER sent)
)
SELECT store_id AS id_sucursal_bk, row_number() OVER history::int AS version,
       batch_no AS opened_batch, surface_m2 AS superficie_m2, city AS ciudad_sucursal,
       province AS provincia_sucursal,
       if(row_number() OVER history = 1, coalesce(opening_date, DATE '1900-01-01'),
          fecha_carga::date) AS fecha_inicio,
       lead(fecha_carga::date) OVER history AS fecha_fin,
       lead(fecha_carga) OVER history IS NULL AS es_actual
FROM opening WINDOW history AS (PARTITION BY store_id ORDER BY batch_no)
UNION ALL SELECT -1, 0, 0, 0, 'Desconocido', 'Desconocido', DATE '1900-01-01', NULL, true
