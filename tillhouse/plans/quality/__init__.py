"""Data quality profiling and reconciliation checks for source data."""
