WITH records AS (
    SELECT *, try_cast(regexp_extract(cell['category_id'], $id, 1) AS bigint) AS category_id
    FROM landed_records
), listed AS (
    SELECT drop_id, category_id, first(cell['category_name'] ORDER BY record_no) AS listed_name
    FROM records WHERE file_name = 'categories.csv' GROUP BY ALL
), chosen AS (
    SELECT *, if('category_name' IN header, 'FILE', 'LOOKUP') AS way,
           if(way = 'FILE', cell['category_name'], listed_name) AS name
    FROM records LEFT JOIN listed USING (drop_id, category_id) WHERE file_name = 'products.csv'
)
SELECT file_id, record_no,
       try_cast(regexp_extract(cell['product_id'], $id, 1) AS bigint) AS product_id,
       coalesce(name, 'Sin Categoría') AS category_name, if(name IS NULL, 'DEFAULT', way) AS origin
FROM chosen
