"""Reusable DataFrame transformations for the pipeline.

Any key may be skewed, so groups are reduced with aggregations, which combine map-side before the
shuffle, and the results are joined back with `joins.lookup`. Window functions run only over
partitions of bounded size: one id's deliveries (at most one per batch) or a size-limited bucket.
"""
