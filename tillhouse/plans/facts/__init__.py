"""Sales facts at line grain: dimension version lookups and change data capture."""
