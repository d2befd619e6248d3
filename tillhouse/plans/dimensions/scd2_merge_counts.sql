SELECT batch_no, dimension, delivered, new_keys, changed_keys,
       delivered - new_keys - changed_keys AS unchanged_keys, current_rows, total_rows
FROM (SELECT batch_no, unnest(['customer', 'product', 'store']) AS dimension FROM load_batches) b,
     LATERAL (SELECT count(DISTINCT business_key) AS delivered FROM key_entries e
              WHERE e.batch_no = b.batch_no AND e.dimension = b.dimension),
     LATERAL (SELECT count(*) FILTER (opened_batch = b.batch_no AND version = 1) AS new_keys,
                     count(*) FILTER (opened_batch = b.batch_no AND version > 1) AS changed_keys,
                     count(DISTINCT business_key) AS current_rows, count(*) AS total_rows
              FROM dimension_versions v
              WHERE opened_batch <= b.batch_no AND v.dimension = b.dimension)
