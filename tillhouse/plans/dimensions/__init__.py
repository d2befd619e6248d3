"""The calendar dimension, the three SCD Type 2 dimensions, and the id mapping tables."""
