"""Raw staging of source CSV files, from a drop folder or from the rows of a landing table."""
