-- Delivered customers, repeats once, with dates as read. error_reason is empty for a valid row.
SELECT * REPLACE (born AS birth_date, registered AS registration_date),
       if((born IS NULL AND regexp_matches(birth_date, '[^[:space:]]'))
          OR (registered IS NULL AND regexp_matches(registration_date, '[^[:space:]]')),
          'Fecha inválida', '') AS error_reason
FROM (SELECT DISTINCT *,
             try_cast(regexp_extract(birth_date, $date, 1) AS date) AS born,
             try_cast(regexp_extract(registration_date, $date, 1) AS date) AS registered
      FROM src_customers)
