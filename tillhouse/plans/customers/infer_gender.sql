WITH matched AS (
    SELECT batch_no, customer_id,
           CASE c.gender WHEN 'F' THEN 'Femenino' WHEN 'M' THEN 'Masculino' END AS coded,
           max(entry_no) AS entry_no, arg_max(d.gender, entry_no) AS listed
    FROM typed_customers c LEFT JOIN name_dictionary d ON contains(lower(customer_name), name_key)
    GROUP BY 1, 2, 3
)
SELECT batch_no, customer_id, coalesce(listed, coded, 'No Informado') AS gender,
       if(listed IS NOT NULL, 'NAME', if(coded IS NOT NULL, 'CODE', 'NONE')) AS basis,
       entry_no, coalesce(listed <> coded, false) AS overrides_code
FROM matched
