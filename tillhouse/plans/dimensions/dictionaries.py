"""Mapping tables that translate a sale's source ids into business keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.deliveries import (
    drop_unchanged_records,
    latest,
    with_batch_span,
)
from tillhouse.plans.dimensions.model import Dimension

SCHEMA = "source_id bigint, business_key string, batch_no bigint"


def build_entries(dimension: Dimension, clean_rows: DataFrame) -> DataFrame:
    """Build an entry mapping each clean row's source id to its business key."""
    entries = clean_rows.select(dimension.entity.id, dimension.key.source, "batch_no")
    return entries.toDF("source_id", "business_key", "batch_no")


def get_latest_entries(all_entries: DataFrame) -> DataFrame:
    """Return the entry from the latest batch for each source id, even if its key is null."""
    return latest(all_entries, "source_id")


def build_key_history(all_entries: DataFrame) -> DataFrame:
    """Build each source id's business key history, with the batch range each key was valid for."""
    return with_batch_span(
        drop_unchanged_records(all_entries, "source_id", ["business_key"]), "source_id"
    )
