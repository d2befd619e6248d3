"""Customer deduplication, identity resolution, gender inference, age and registration dates."""
