"""Turn raw staging data into typed, validated, deduplicated tables and quarantine invalid rows."""
