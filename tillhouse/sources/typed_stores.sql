-- Delivered stores, repeats once, with values as read. error_reason is empty for a valid row.
SELECT * REPLACE (surface AS surface_m2, opened AS opening_date),
       concat_ws(' | ', if(surface > 0, NULL, 'Superficie<=0/Nula'),
                        if(opened IS NULL AND regexp_matches(opening_date, '[^[:space:]]'),
                           'Fecha inválida', NULL)) AS error_reason
FROM (SELECT DISTINCT *,
             try_cast(regexp_extract(surface_m2, $number, 1) AS decimal(10,2)) AS surface,
             try_cast(regexp_extract(opening_date, $date, 1) AS date) AS opened
      FROM src_stores)
