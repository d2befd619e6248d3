"""Streaming upserts into the current products table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.validation import checked
from tillhouse.plans.cleaning.tables import active_flag
from tillhouse.sources.entities import PRODUCTS
from tillhouse.storage.blocks import BlockPartitioning
from tillhouse.storage.tables import TableStore, Transaction
from tillhouse.streaming.runner import start_table_sink

CURRENT_PRODUCTS = "current_products"

TABLES = {
    CURRENT_PRODUCTS: (
        "product_id bigint, batch_no bigint, first_batch bigint, sku string, product_name string, "
        "unit string, unit_cost decimal(12,2), list_price decimal(12,2), active_flag int",
        BlockPartitioning("product_id"),
    )
}


def start(
    products_df: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert each product's latest valid record by batch number, regardless of arrival order."""
    value_cols = ("batch_no", "sku", "product_name", "unit", "unit_cost", "list_price")
    latest_record = max_by(
        struct(*value_cols, active_flag().alias("active_flag")), "batch_no"
    )
    latest_df = (
        checked(products_df, PRODUCTS)
        .filter("valid")
        .groupBy("product_id")
        .agg(F.min("batch_no").alias("first_batch"), latest_record.alias("newest"))
        .select("product_id", "first_batch", "newest.*")
    )
    return start_table_sink(
        latest_df, store, TABLES, _upsert, name="products", every=every
    )


def _upsert(update: Transaction, touched: DataFrame) -> None:
    update.upsert(CURRENT_PRODUCTS, touched, "product_id")
