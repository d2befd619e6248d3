-- Each entity of each drop, with its file if there is one; records is null for a broken file.
SELECT drops.drop_id, entity, file_id, load_type, records
FROM (SELECT DISTINCT drop_id,
             unnest(['categories', 'customers', 'employees', 'order_details', 'orders',
                     'payment_methods', 'products', 'promotions', 'stores', 'suppliers']) AS entity
      FROM landing_files) drops
LEFT JOIN landing_files f ON f.drop_id = drops.drop_id AND file_name = entity || '.csv'
LEFT JOIN (SELECT file_id, count(*) - 1 AS records FROM landed_lines GROUP BY ALL) USING (file_id)
