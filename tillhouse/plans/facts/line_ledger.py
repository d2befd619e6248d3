"""Sales keyed by the source system's line ID.

The star schema matches lines by ticket and dimension versions, so correcting the customer on a
header inserts its lines again. This table provides a view of sales in which corrections never
cause double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, zeroifnull

from tillhouse.operators.deliveries import drop_unchanged_records
from tillhouse.plans.facts.deliveries import get_valid_lines
from tillhouse.sources.entities import DATE, ID, MEASURE, MONEY, ORDER_DETAILS
from tillhouse.sources.staging import INITIAL_BATCH, Staging
from tillhouse.storage.blocks import BlockPartitioning
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import TableStore

LINE_LEDGER_TABLE = "sales_by_line"

VALUE_COLUMN_TYPES = {
    "order_id": ID,
    "order_date": DATE,
    "customer_id": ID,
    "store_id": ID,
    "product_id": ID,
    "quantity": MEASURE,
    "unit_price": MONEY,
    "discount_amount": MONEY,
    "net_amount": MONEY,
}
SCHEMA = (
    f"order_detail_id bigint, {', '.join(f'{name} {dtype}' for name, dtype in VALUE_COLUMN_TYPES.items())}, "
    "inserted_batch bigint, changed_batch bigint, update_count int"
)


def upsert_lines(store: TableStore, staging: Staging) -> None:
    """Upsert unprocessed batches into the ledger, writing only the blocks that change."""
    next_batch = store.recall("next_ledger_batch", INITIAL_BATCH)
    pending = staging.between(next_batch)
    raw_lines = pending.raw(ORDER_DETAILS)
    first_batch, last_batch = raw_lines.agg(
        F.min("batch_no"), F.max("batch_no")
    ).first()
    with store.update() as transaction:
        transaction.create(
            LINE_LEDGER_TABLE,
            SCHEMA,
            BlockPartitioning("order_detail_id"),
            keep_existing=True,
        )
        if last_batch is None:
            return
        lines = _to_ledger_rows(pending)
        if LINE_LEDGER_TABLE in store.tables:
            stored = store.read(
                LINE_LEDGER_TABLE, ids=raw_lines.select("order_detail_id")
            )
            lines = _collapse_to_latest_state(lines.unionByName(stored))
            changed_lines = materialize(
                lines.filter(col("changed_batch") >= next_batch)
            )
            transaction.upsert(LINE_LEDGER_TABLE, changed_lines, "order_detail_id")
        else:
            transaction.append(
                LINE_LEDGER_TABLE,
                _collapse_to_latest_state(lines) if first_batch < last_batch else lines,
            )
        transaction.remember(next_ledger_batch=last_batch + 1)


def _to_ledger_rows(staging: Staging) -> DataFrame:
    """Convert valid staged lines to the ledger schema, treating each record as a new insert."""
    return (
        get_valid_lines(staging)
        .withColumn("discount_amount", zeroifnull("discount_amount"))
        .selectExpr(
            "order_detail_id",
            *VALUE_COLUMN_TYPES,
            "batch_no AS inserted_batch",
            "batch_no AS changed_batch",
            "0 AS update_count",
        )
    )


def _collapse_to_latest_state(line_history: DataFrame) -> DataFrame:
    """Return the latest state of each line, counting each change in its values as an update."""
    return (
        drop_unchanged_records(
            line_history, "order_detail_id", VALUE_COLUMN_TYPES, by="changed_batch"
        )
        .groupBy("order_detail_id")
        .agg(
            *(max_by(name, "changed_batch").alias(name) for name in VALUE_COLUMN_TYPES),
            F.min("inserted_batch").alias("inserted_batch"),
            F.max("changed_batch").alias("changed_batch"),
            (F.sum("update_count") + count("*") - 1).alias("update_count"),
        )
    )
