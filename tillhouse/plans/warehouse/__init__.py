"""The warehouse: star schema definition, initial and incremental loads, and audit logs."""
