SELECT load_type, entity, count(records) AS files_loaded, count(*) - count(records) AS files_failed,
       coalesce(sum(records), 0)::bigint AS rows_loaded, coalesce(max(records), 0) AS largest_file
FROM landed_entities WHERE file_id IS NOT NULL GROUP BY ALL
