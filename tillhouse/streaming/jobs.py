"""Entry points that connect each stream to a source folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.entities import CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS
from tillhouse.sources.staging import LANDING_FILES, LOAD_BATCHES, read_table
from tillhouse.storage.tables import TableStore
from tillhouse.streaming import (
    customer_moves,
    landed_files,
    line_matching,
    line_quarantine,
    products,
    store_sales,
    warehouse,
)
from tillhouse.streaming.runner import read_table_stream, with_state_partitions

# The streams that keep state in Spark, and their default number of `state_partitions`.
STATEFUL_STREAMS = ("products", "customer_moves")
STATE_PARTITIONS = 16


def _start_landed_files(
    folder: str, store: TableStore, every: str | None = None
) -> StreamingQuery:
    return landed_files.start(
        read_table_stream(store.spark, folder, LANDING_FILES), store, every
    )


def _start_line_quarantine(
    folder: str, store: TableStore, every: str | None = None
) -> StreamingQuery:
    lines_df = read_table_stream(store.spark, folder, ORDER_DETAILS.source_table)
    return line_quarantine.start(lines_df, store, every)


def _start_products(
    folder: str,
    store: TableStore,
    every: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    session = with_state_partitions(store.spark, state_partitions)
    return products.start(
        read_table_stream(session, folder, PRODUCTS.source_table), store, every
    )


def _start_customer_moves(
    folder: str,
    store: TableStore,
    every: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    session = with_state_partitions(store.spark, state_partitions)
    customers_df = read_table_stream(session, folder, CUSTOMERS.source_table)
    return customer_moves.start(
        customers_df,
        lambda: read_table(store.spark, folder, LOAD_BATCHES),
        store,
        every,
    )


def _start_store_sales(
    folder: str, store: TableStore, every: str | None = None
) -> StreamingQuery:
    return store_sales.start(
        read_table_stream(store.spark, folder, ORDERS.source_table), store, every
    )


def _start_line_matching(
    folder: str, store: TableStore, every: str | None = None
) -> StreamingQuery:
    orders_df = read_table_stream(store.spark, folder, ORDERS.source_table)
    lines_df = read_table_stream(store.spark, folder, ORDER_DETAILS.source_table)
    return line_matching.start(orders_df, lines_df, store, every)


# Each takes the source folder, the target store and, to keep running, a trigger interval.
STREAMS = {
    "warehouse": warehouse.start,
    "landed_files": _start_landed_files,
    "line_quarantine": _start_line_quarantine,
    "products": _start_products,
    "customer_moves": _start_customer_moves,
    "store_sales": _start_store_sales,
    "line_matching": _start_line_matching,
}
