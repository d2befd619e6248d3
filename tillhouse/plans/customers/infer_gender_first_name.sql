WITH customers AS (
    SELECT batch_no, customer_id,
           CASE gender WHEN 'F' THEN 'Femenino' WHEN 'M' THEN 'Masculino' END AS coded,
           nullif(split_part(ltrim(regexp_replace(
               translate(lower(customer_name), 'áéíóúüñ', 'aeiouun'),
               '[\x{0300}-\x{036F}]', '', 'g'), ' '), ' ', 1), '') AS first_name
    FROM typed_customers
), names AS (
    SELECT regexp_replace(translate(lower(name_key), 'áéíóúüñ', 'aeiouun'),
                          '[\x{0300}-\x{036F}]', '', 'g') AS first_name,
           arg_max(gender, entry_no) AS listed
    FROM name_dictionary GROUP BY ALL
)
SELECT batch_no, customer_id, first_name, coalesce(listed, coded, 'No Informado') AS gender,
       if(listed IS NOT NULL, 'NAME', if(coded IS NOT NULL, 'CODE', 'NONE')) AS basis
FROM customers LEFT JOIN names USING (first_name)
