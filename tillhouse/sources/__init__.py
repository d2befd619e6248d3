"""The retail chain's source entities and the readers for each input format."""
