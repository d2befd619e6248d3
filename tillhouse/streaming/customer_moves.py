"""Customer address history (SCD Type 2), rebuilt when late-arriving records change it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    format_string,
    inline,
    lit,
    raise_error,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import BEGINNING_OF_TIME
from tillhouse.operators.joins import join_batch_attributes
from tillhouse.operators.validation import checked
from tillhouse.operators.versioning import TrackedColumn, versions
from tillhouse.sources.entities import CUSTOMERS
from tillhouse.storage.blocks import BlockPartitioning
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import TableStore, Transaction
from tillhouse.streaming.runner import start_table_sink

ADDRESS_HISTORY = "customer_addresses"

TABLES = {
    ADDRESS_HISTORY: (
        "customer_id bigint, version int, opened_batch bigint, city string, province string, "
        "fecha_inicio date, fecha_fin date, es_actual boolean",
        BlockPartitioning("customer_id"),
    )
}


def start(
    customers_df: DataFrame,
    read_batches: Callable[[], DataFrame],
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains the address history of incoming customers.

    The streaming state holds each customer's records, at most one per batch. A late record can
    shift, add or remove versions, so each affected customer's history is recomputed.

    `read_batches` returns the load timestamps and is called for each micro-batch. A row whose batch
    isn't listed yet fails the stream and is reprocessed on restart.
    """
    address_record = struct("batch_no", "city", "province", "registration_date")
    customer_records_df = (
        checked(customers_df, CUSTOMERS)
        .filter("valid")
        .groupBy("customer_id")
        .agg(collect_set(address_record).alias("deliveries"))
    )

    def upsert_history(update: Transaction, batch_df: DataFrame) -> None:
        records_df = batch_df.select("customer_id", inline("deliveries"))
        update.upsert(
            ADDRESS_HISTORY,
            materialize(_build_address_history(records_df, read_batches())),
            "customer_id",
        )

    return start_table_sink(
        customer_records_df,
        store,
        TABLES,
        upsert_history,
        name="customer_moves",
        every=every,
    )


def _build_address_history(records_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    missing_batch_error = raise_error(
        format_string("batch %d is not listed", "batch_no")
    )
    dated_df = join_batch_attributes(records_df, batches_df).withColumns(
        {
            "opened_batch": col("batch_no"),
            "run_date": coalesce(col("run_ts").cast("date"), missing_batch_error),
            "fecha_inicio": coalesce("registration_date", lit(BEGINNING_OF_TIME)),
        }
    )
    return versions(
        dated_df, "customer_id", [TrackedColumn("city"), TrackedColumn("province")]
    )
