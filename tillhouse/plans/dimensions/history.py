"""Build and incrementally update a dimension's SCD Type 2 history from clean rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tillhouse.concurrency import side_by_side
from tillhouse.frames import literal_frame
from tillhouse.operators import versioning
from tillhouse.operators.deliveries import latest
from tillhouse.operators.joins import union_all
from tillhouse.operators.numbering import assign_keys, last_key
from tillhouse.plans.dimensions.model import Dimension
from tillhouse.storage.scratch import materialize


def prepare_source_rows(
    dimension: Dimension, clean_rows: DataFrame, run_date: Column
) -> DataFrame:
    """Map clean rows to the dimension's columns, with one row per business key and `opened_batch`.

    If several source ids share a business key, the row with the highest id is kept.
    """
    column_map = {
        column.name: column.source for column in (dimension.key, *dimension.attributes)
    }
    column_map |= {"opened_batch": "batch_no", "source_id": dimension.entity.id}
    source_rows = (
        clean_rows.dropna(subset=dimension.key.source)
        .withColumn("run_date", run_date)
        .withColumns(dimension.derive())
        .select(*column_map.values(), "run_date", "fecha_inicio")
        .toDF(*column_map, "run_date", "fecha_inicio")
    )
    if dimension.dictionary:
        source_rows = latest(
            source_rows, dimension.business_key, "opened_batch", by="source_id"
        )
    return source_rows.drop("source_id")


def versions(dimension: Dimension, source_rows: DataFrame) -> DataFrame:
    """Build versions from `prepare_source_rows` output, with no surrogate keys or unknown member."""
    return versioning.versions(source_rows, dimension.business_key, dimension.tracked)


def build_initial_versions(source_rows: DataFrame) -> DataFrame:
    """Build the same result as `versions` for a single batch, which needs no change detection."""
    return source_rows.drop("run_date").withColumns(
        {"version": lit(1), "es_actual": lit(True)}
    )


def unknown_member(spark: SparkSession, dimension: Dimension) -> DataFrame:
    """Return the unknown member row, with key -1 and version 0."""
    return literal_frame(spark, [dimension.unknown_member.values()], dimension.schema)


def build_dimension_table(dimension: Dimension, new_versions: DataFrame) -> DataFrame:
    """Build a full dimension from the unknown member and `new_versions`, with keys from 1."""
    unknown = unknown_member(new_versions.sparkSession, dimension)
    return union_all([unknown, _assign_surrogate_keys(dimension, new_versions)])


def compute_scd2_changes(
    dimension: Dimension, existing: DataFrame, source_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the `existing` versions to close and the new versions to insert.

    `source_rows` is the `prepare_source_rows` output for later batches; only its business keys are
    compared. New surrogate keys continue from the highest existing one.
    """
    key = dimension.surrogate_key
    business_key = dimension.business_key
    is_new = isnull(key)
    current = existing.filter("es_actual AND version > 0").join(
        source_rows, business_key, "left_semi"
    )
    history = versions(dimension, union_all([source_rows, current]))
    with side_by_side(existing.sparkSession) as submit:
        max_key_future = submit(last_key, existing, key)
        changes = materialize(history.filter(is_new | ~col("es_actual")))
    new_versions = _assign_surrogate_keys(
        dimension, changes.filter(is_new).drop(key), max_key_future.result()
    )
    return changes.filter(~is_new), new_versions


def _assign_surrogate_keys(
    dimension: Dimension, new_versions: DataFrame, max_key: int = 0
) -> DataFrame:
    return assign_keys(
        new_versions,
        dimension.surrogate_key,
        spread_by=dimension.business_key,
        order_by=[dimension.business_key],
        batch="opened_batch",
        after=max_key,
    )
