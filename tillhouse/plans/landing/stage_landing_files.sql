SELECT drop_id, entity,
       if(file_id IS NULL, 'SKIPPED', if(records IS NULL, 'ERROR', 'LOADED')) AS status,
       coalesce(records, 0) AS rows_loaded,
       count(records) OVER (PARTITION BY drop_id)::int AS drop_tables,
       coalesce(sum(records) OVER (PARTITION BY drop_id), 0)::bigint AS drop_rows
FROM landed_entities
