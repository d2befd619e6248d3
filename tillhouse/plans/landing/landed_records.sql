-- Each record of the unbroken files, with its values by column name in the map `cell`.
SELECT file_id, drop_id, load_type, file_name, record_no, header,
       map_from_entries([(name, nullif(fields[list_position(header, name)], ''))
                         FOR name IN list_distinct(header)]) AS cell
FROM landed_lines JOIN landing_files USING (file_id)
WHERE record_no > 0
