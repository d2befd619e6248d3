"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def held_out() -> Column:
    """Return whether a document is in the 25% test split, which is excluded from training."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def document_key() -> Column:
    """Build a join key that sorts by id and distinguishes documents with null or duplicate ids."""
    # A key read back from Parquet has nullable fields. This key must match that nullability, or
    # joining the two adds a cast that prevents Spark from reusing its partitioning.
    digest = when(isnotnull("text"), xxhash64("text"))
    return struct(col("doc_id").alias("id"), digest.alias("digest"))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left join `results` to `docs` and add the fields of `build_struct(value)` as columns.

    `results` must have two columns, a `document_key` and a value, and at most one row per key.
    The value is null for unmatched documents.
    """
    key_col = temp_column_name()
    value_col = temp_column_name()
    joined = lookup(
        docs.withColumn(key_col, document_key()),
        results.toDF(key_col, value_col),
        key_col,
    )
    return with_struct_fields(joined, build_struct(col(value_col))).drop(
        key_col, value_col
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `row` struct that protects input columns from overwrites."""
    row = struct("*").withField("text", lit(None).cast("string"))
    return docs.select("doc_id", "text", row.alias("row"))


def unpack_rows(df: DataFrame, **overrides: Column) -> DataFrame:
    """Restore the columns saved by `pack_rows`, applying the current `text` and any `overrides`."""
    overrides["text"] = col("text")
    names = df.schema["row"].dataType.names
    return df.select(
        *(overrides.get(name, col("row")[name]).alias(name) for name in names)
    )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared directory and delete its upstream shuffle files.

    Spark would otherwise keep them until a later garbage collection, so an operator would need
    enough disk space for all of its steps at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
