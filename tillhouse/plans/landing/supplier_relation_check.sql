WITH ids AS (
    SELECT drop_id, file_name,
           try_cast(regexp_extract(cell['supplier_id'], $id, 1) AS bigint) AS supplier_id
    FROM landed_records
), listed AS (
    SELECT supplier_id, list(drop_id) AS drops FROM ids WHERE file_name = 'suppliers.csv' GROUP BY 1
)
SELECT drop_id, count(*) AS product_records, count(*) FILTER (supplier_id IS NULL) AS null_refs,
       count(*) FILTER (NOT list_contains(drops, drop_id)) AS other_drop_refs,
       count(supplier_id) FILTER (drops IS NULL) AS dangling_refs
FROM ids LEFT JOIN listed USING (supplier_id) WHERE file_name = 'products.csv' GROUP BY ALL
