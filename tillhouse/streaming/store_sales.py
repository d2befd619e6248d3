"""Daily sales per store, corrected when a ticket is resent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import side_by_side
from tillhouse.functions.measures import total
from tillhouse.operators.joins import union_all
from tillhouse.operators.validation import checked
from tillhouse.plans.dimensions.model import UNKNOWN_KEY
from tillhouse.sources.entities import ORDERS
from tillhouse.storage.blocks import BlockPartitioning
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import TableStore, Transaction
from tillhouse.streaming.runner import start_table_sink

COUNTED_TICKETS = "counted_tickets"
DAILY_SALES = "daily_store_sales"

TABLES = {
    COUNTED_TICKETS: (
        "order_id bigint, first_batch bigint, batch_no bigint, order_date date, store_id bigint, "
        "net_amount decimal(12,2)",
        BlockPartitioning("order_id"),
    ),
    DAILY_SALES: (
        "order_date date, store_id bigint, ticket_count bigint, net_amount decimal(38,2), "
        "corrected_tickets bigint",
        None,
    ),
}

_VALUE_COLUMNS = ("batch_no", "order_date", "store_id", "net_amount")


def start(
    orders: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start the daily sales stream, counting each ticket once using its latest valid row by batch number.

    Totals are updated incrementally: only the tickets in a micro-batch are looked up. Their previous
    contributions are subtracted from the totals and their current contributions are added.
    """
    tickets = (
        checked(orders, ORDERS)
        .filter("valid")
        .select("order_id", col("batch_no").alias("first_batch"), *_VALUE_COLUMNS)
        .fillna({"store_id": UNKNOWN_KEY})
    )
    return start_table_sink(
        tickets,
        store,
        TABLES,
        _update_daily_totals,
        name="store_sales",
        every=trigger_interval,
    )


def _update_daily_totals(update: Transaction, arrived: DataFrame) -> None:
    store = update.store
    previous = materialize(store.read(COUNTED_TICKETS, ids=arrived.select("order_id")))
    latest_values = (max_by(name, "batch_no").alias(name) for name in _VALUE_COLUMNS)
    current = materialize(
        union_all([previous, arrived])
        .groupBy("order_id")
        .agg(F.min("first_batch").alias("first_batch"), *latest_values)
    )
    totals = (
        union_all(
            [
                store.read(DAILY_SALES),
                _build_ticket_deltas(previous, -1),
                _build_ticket_deltas(current, 1),
            ]
        )
        .groupBy("order_date", "store_id")
        .agg(
            F.sum("ticket_count").alias("ticket_count"),
            total("net_amount").alias("net_amount"),
            F.sum("corrected_tickets").alias("corrected_tickets"),
        )
    )
    with side_by_side(store.spark) as start_job:
        start_job(update.upsert, COUNTED_TICKETS, current, "order_id")
        update.replace(DAILY_SALES, totals.filter("ticket_count > 0"))


def _build_ticket_deltas(tickets: DataFrame, sign: int) -> DataFrame:
    is_corrected = col("batch_no") > col("first_batch")
    return tickets.select(
        "order_date",
        "store_id",
        lit(sign).alias("ticket_count"),
        (col("net_amount") * sign).alias("net_amount"),
        when(is_corrected, sign).otherwise(0).alias("corrected_tickets"),
    )
