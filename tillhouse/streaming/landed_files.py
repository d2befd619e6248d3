"""Streaming ingestion of landing files into raw staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.landing.staging import (
    FILE_LOG_TABLE,
    FILE_LOG_SCHEMA,
    staged_schema,
    write_staged,
)
from tillhouse.sources.entities import ENTITIES
from tillhouse.storage.blocks import BlockPartitioning
from tillhouse.storage.tables import TableStore, Transaction
from tillhouse.streaming.runner import start_table_sink

STAGING_TOTALS = "staging_totals"

TABLES = {
    **{entity.staged_table: (staged_schema(entity), None) for entity in ENTITIES},
    FILE_LOG_TABLE: (FILE_LOG_SCHEMA, BlockPartitioning("file_id")),
    STAGING_TOTALS: (
        "load_type string, entity string, files_loaded bigint, files_failed bigint, "
        "rows_loaded bigint, largest_file bigint",
        None,
    ),
}


def start(
    files: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Stage each file's records exactly once and maintain totals per load type and entity."""
    return start_table_sink(
        files, store, TABLES, _stage_files, name="landed_files", every=every
    )


def _stage_files(update: Transaction, files: DataFrame) -> None:
    store = update.store
    # The file source tracks Parquet files by name, so a copy under another name is read again.
    already_staged_df = store.read(FILE_LOG_TABLE, ids=files.select("file_id"))
    new_files_df = files.dropDuplicates(["file_id"]).join(
        already_staged_df, "file_id", "left_anti"
    )
    file_stats_df = write_staged(new_files_df, update.append).select(
        "load_type",
        "entity",
        isnull("problem").cast("bigint").alias("files_loaded"),
        isnotnull("problem").cast("bigint").alias("files_failed"),
        "rows_loaded",
        col("rows_loaded").alias("largest_file"),
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("files_loaded", "files_failed", "rows_loaded")
    )
    totals_df = (
        store.read(STAGING_TOTALS)
        .unionByName(file_stats_df)
        .groupBy("load_type", "entity")
        .agg(*sum_exprs, F.max("largest_file").alias("largest_file"))
    )
    update.replace(STAGING_TOTALS, totals_df)
