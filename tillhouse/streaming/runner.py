"""Streaming Parquet source, and a table sink that applies each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.staging import SCHEMAS
from tillhouse.storage.blocks import BlockPartitioning
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.tables import TableStore, Transaction

SOURCE_OPTIONS = {
    # Process a backlog in bounded micro-batches to limit the work lost on failure.
    "maxBytesPerTrigger": 2**39,
    # By default Spark ignores a file whose timestamp is a week older than the newest it has seen.
    "maxFileAge": "36500d",
}


def read_table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream `<folder>/<table>.parquet` with its declared schema as files are added to it."""
    # Use a glob so that the path can be a single file, a directory, or not exist yet.
    pattern = f"{folder}/{{{table}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**SOURCE_OPTIONS)
        .parquet(pattern)
    )


def with_state_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a copy of the session whose streams use `num_partitions` state store partitions.

    A stream fixes this number from the shuffle partition setting on its first start. Each partition
    commits a file per micro-batch, so the thousands that suit a batch load would slow it down.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


def start_table_sink(
    stream_df: DataFrame,
    store: TableStore,
    tables: Mapping[str, tuple[str, BlockPartitioning | None]],
    apply_batch: Callable[[Transaction, DataFrame], object],
    *,
    name: str,
    every: str | None = None,
    split_by: str | None = None,
    then: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Create any missing `tables` and start a stream that calls `apply_batch` per micro-batch.

    `every` is the trigger interval, such as '5 minutes'. Without it, the stream processes all
    available data and stops. The checkpoint is kept in the store. Each micro-batch ID is committed
    with its changes, so a micro-batch that Spark replays after a restart is detected and skipped.

    `split_by` partitions the materialized micro-batch by a column that `apply_batch` filters on.
    `then` runs after every micro-batch, including skipped ones, and must be idempotent.
    """
    with store.update() as update:
        for table, (schema, partitioning) in tables.items():
            update.create(table, schema, partitioning, keep_existing=True)
    last_batch_key = f"{name}_micro_batch"

    def process_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # Consume even a skipped micro-batch, because that is what commits the streaming state.
            materialized_df = materialize(
                batch_df, partition_by=split_by, read_in=store.spark
            )
            if batch_id > store.recall(last_batch_key, -1):
                with store.update() as update:
                    apply_batch(update, materialized_df)
                    update.remember(**{last_batch_key: batch_id})
        if then:
            then()

    return (
        stream_df.writeStream.option(
            "checkpointLocation", store.folder.path(f"_checkpoints/{name}")
        )
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .outputMode("update")
        .foreachBatch(process_micro_batch)
        .start()
    )
