"""Streaming validation and quarantine of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import side_by_side
from tillhouse.functions.measures import total
from tillhouse.operators.deliveries import once
from tillhouse.operators.joins import union_all
from tillhouse.operators.validation import checked, error_reason, raw_row_json
from tillhouse.sources.entities import ORDER_DETAILS
from tillhouse.storage.blocks import BlockPartitioning
from tillhouse.storage.tables import TableStore, Transaction
from tillhouse.streaming.runner import start_table_sink

VALID_LINES = "valid_lines"
REJECTED_LINES = "rejected_lines"

_LINE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ORDER_DETAILS.columns.items()
)
TABLES = {
    VALID_LINES: (
        f"batch_no bigint, {_LINE_SCHEMA}",
        BlockPartitioning("order_detail_id"),
    ),
    REJECTED_LINES: (
        "batch_no bigint, order_detail_id bigint, net_amount decimal(12,2), "
        "error_reason string, raw_data string",
        BlockPartitioning("order_detail_id"),
    ),
}


def start(
    lines: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Route each line exactly once to the valid lines table or the quarantine table.

    Lines are deduplicated against the target tables, because streaming state would have to hold
    the ID of every line ever sold.
    """
    is_rejected = ~col("valid")
    error_cols = {
        "error_reason": when(is_rejected, error_reason(ORDER_DETAILS)),
        "raw_data": when(is_rejected, raw_row_json()),
    }
    validated_df = checked(lines, ORDER_DETAILS).withColumns(error_cols).drop("sent")
    return start_table_sink(
        validated_df, store, TABLES, _route_lines, name="line_quarantine", every=every
    )


def _route_lines(update: Transaction, lines: DataFrame) -> None:
    def append_new_lines(table: str, df: DataFrame) -> None:
        existing_df = update.store.read(table, ids=df.select("order_detail_id"))
        new_lines_df = once(df, "order_detail_id").join(
            existing_df, ["order_detail_id", "batch_no"], "left_anti"
        )
        update.append(table, new_lines_df)

    with side_by_side(update.store.spark) as submit:
        submit(append_new_lines, VALID_LINES, lines.filter("valid"))
        submit(append_new_lines, REJECTED_LINES, lines.filter("NOT valid"))


def outcomes(store: TableStore) -> DataFrame:
    """Return line counts and net totals per batch and outcome ('OK' or the rejection reasons)."""
    return (
        union_all([store.read(VALID_LINES), store.read(REJECTED_LINES)])
        .groupBy("batch_no", coalesce("error_reason", lit("OK")).alias("outcome"))
        .agg(count("*").alias("line_count"), total("net_amount").alias("net_total"))
    )
