"""Match order lines to their headers, regardless of batch or arrival order.

A stream-stream join can emit an unmatched line only after the watermark has passed. Here a line
is stored as an orphan immediately and matched whenever its header arrives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.deliveries import get_earliest_records
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.validation import checked
from tillhouse.sources.entities import ORDER_DETAILS, ORDERS
from tillhouse.storage.blocks import BlockPartitioning
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import TableStore, Transaction
from tillhouse.streaming.runner import start_table_sink

FIRST_HEADERS = "first_headers"
MATCHED_LINES = "matched_lines"
# Index for locating the blocks of an order's lines. Lines moved to another order may remain listed.
LINES_OF_ORDERS = "lines_of_orders"

TABLES = {
    FIRST_HEADERS: (
        "order_id bigint, header_batch bigint, order_date date",
        BlockPartitioning("order_id"),
    ),
    LINES_OF_ORDERS: (
        "order_id bigint, order_detail_id bigint",
        BlockPartitioning("order_id"),
    ),
    MATCHED_LINES: (
        "order_detail_id bigint, order_id bigint, line_batch bigint, header_batch bigint, "
        "order_date date, net_amount decimal(12,2), status string",
        BlockPartitioning("order_detail_id"),
    ),
}

# The ID and batch columns must come first, in that order.
_HEADER_COLUMNS = ("order_id", "header_batch", "order_date")
_LINE_COLUMNS = ("order_detail_id", "line_batch", "order_id", "net_amount")


def start(
    orders_df: DataFrame,
    lines_df: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Join each line's earliest valid record to the earliest valid header of its order."""
    headers_df = (
        checked(orders_df, ORDERS)
        .filter("valid")
        .withColumnRenamed("batch_no", "header_batch")
    )
    lines_df = (
        checked(lines_df, ORDER_DETAILS)
        .filter("valid")
        .withColumnRenamed("batch_no", "line_batch")
    )
    combined_df = union_all(
        [lines_df.select(*_LINE_COLUMNS), headers_df.select(*_HEADER_COLUMNS)]
    )
    return start_table_sink(
        combined_df,
        store,
        TABLES,
        _match_lines_to_headers,
        name="line_matching",
        every=every,
    )


def _match_lines_to_headers(update: Transaction, arrived: DataFrame) -> None:
    new_headers_df = arrived.filter("header_batch IS NOT NULL")
    order_ids_df = new_headers_df.select("order_id")
    headers_df = materialize(
        _get_earliest_records(
            _HEADER_COLUMNS, new_headers_df, update.read(FIRST_HEADERS, order_ids_df)
        )
    )
    update.upsert(FIRST_HEADERS, headers_df, "order_id")

    # Match the incoming lines, and rematch stored lines whose header is in this micro-batch.
    new_lines_df = arrived.filter("line_batch IS NOT NULL")
    affected_lines_df = union_all(
        [new_lines_df, update.read(LINES_OF_ORDERS, order_ids_df)]
    )
    existing_lines_df = update.read(
        MATCHED_LINES, materialize(affected_lines_df.select("order_detail_id"))
    )
    lines_df = materialize(
        _get_earliest_records(_LINE_COLUMNS, new_lines_df, existing_lines_df)
    )
    joined_df = lookup(
        lines_df, update.read(FIRST_HEADERS, lines_df.select("order_id")), "order_id"
    )
    matched_df = materialize(joined_df.withColumn("status", _classify_match_status()))
    update.upsert(MATCHED_LINES, matched_df, "order_detail_id")
    index_entries_df = (
        new_lines_df.select("order_id", "order_detail_id").dropna().distinct()
    )
    update.append(LINES_OF_ORDERS, index_entries_df)


def _get_earliest_records(columns: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Return the row with the lowest batch number for each ID."""
    key_col, batch_col, *_ = columns
    return get_earliest_records(union_all(dfs).select(*columns), key_col, by=batch_col)


def _classify_match_status() -> Column:
    header_batch = col("header_batch")
    line_batch = col("line_batch")
    return (
        when(header_batch == line_batch, "SAME_BATCH")
        .when(header_batch < line_batch, "HEADER_EARLIER")
        .when(header_batch > line_batch, "HEADER_LATER")
        .otherwise("ORPHAN")
    )
