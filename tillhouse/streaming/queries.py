"""Queries that run a stream over all available data and return the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.warehouse import star
from tillhouse.storage.tables import TableStore
from tillhouse.streaming import line_quarantine
from tillhouse.streaming.customer_moves import ADDRESS_HISTORY
from tillhouse.streaming.jobs import STREAMS
from tillhouse.streaming.landed_files import STAGING_TOTALS
from tillhouse.streaming.line_matching import MATCHED_LINES
from tillhouse.streaming.products import CURRENT_PRODUCTS
from tillhouse.streaming.store_sales import DAILY_SALES


def _run_stream_to_completion(
    stream: str, spark: SparkSession, data_dir: str
) -> TableStore:
    store = TableStore.temporary(spark)
    STREAMS[stream](data_dir, store).awaitTermination()
    return store


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all registered batches into an empty warehouse and return the stored sales facts."""
    return star.sales_by_version(
        _run_stream_to_completion("warehouse", spark, data_dir)
    )


def stream_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged file and row counts per load type and entity, counting each file once."""
    return _run_stream_to_completion("landed_files", spark, data_dir).read(
        STAGING_TOTALS
    )


def stream_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and net totals of valid and rejected lines per batch and validation outcome."""
    return line_quarantine.outcomes(
        _run_stream_to_completion("line_quarantine", spark, data_dir)
    )


def stream_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored products table, holding the latest valid record per product."""
    return _run_stream_to_completion("products", spark, data_dir).read(CURRENT_PRODUCTS)


def stream_customer_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored address history for every customer ID."""
    return _run_stream_to_completion("customer_moves", spark, data_dir).read(
        ADDRESS_HISTORY
    )


def stream_daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals per day and store, accounting for late and corrected orders."""
    return _run_stream_to_completion("store_sales", spark, data_dir).read(DAILY_SALES)


def stream_order_line_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line joined to its header from any batch, or flagged as an orphan."""
    return _run_stream_to_completion("line_matching", spark, data_dir).read(
        MATCHED_LINES
    )
