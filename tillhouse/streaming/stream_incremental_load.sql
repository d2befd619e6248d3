SELECT * FROM incremental_load
