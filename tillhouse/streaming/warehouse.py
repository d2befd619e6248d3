"""Streaming ingestion of source batches into the warehouse.

Rows and batch listings may arrive out of order, across any number of files, with no batch completion
marker. They are therefore all persisted in inbox tables, and the warehouse always matches a load of
the listed batches from that inbox. When late data arrives for a loaded or skipped batch, the tables
are rolled back to a snapshot before that batch and all batches after the snapshot are reloaded.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import parallel_map
from tillhouse.operators.deliveries import split_duplicate_candidates
from tillhouse.operators.joins import union_all
from tillhouse.plans.facts import changelog
from tillhouse.plans.options import LoadOptions
from tillhouse.plans.warehouse import audit
from tillhouse.plans.warehouse.incremental import catch_up
from tillhouse.plans.warehouse.progress import LoadPreconditionError, LoadProgress
from tillhouse.plans.warehouse.schema import FACT, create_warehouse
from tillhouse.sources.entities import BATCHED_ENTITIES
from tillhouse.sources.staging import INITIAL_BATCH, LOAD_BATCHES, SCHEMAS, Staging
from tillhouse.storage.blocks import BlockPartitioning
from tillhouse.storage.tables import TableReader, TableStore, Transaction
from tillhouse.streaming.runner import read_table_stream, start_table_sink

log = logging.getLogger(__name__)

# Holds the log rows of rolled-back runs, so that `etl_logs` has one successful run per batch.
WITHDRAWN_RUNS = "etl_logs_withdrawn"

# Deduplication key columns for each streamed table.
_TABLE_KEYS = {
    LOAD_BATCHES: ["batch_no"],
    **{e.source_table: [e.id, "batch_no"] for e in BATCHED_ENTITIES},
}
_INBOX_TABLES = {table: f"inbox_{table}" for table in _TABLE_KEYS}

TABLES = {
    **{
        inbox: (SCHEMAS[table], BlockPartitioning("batch_no", width=1))
        for table, inbox in _INBOX_TABLES.items()
    },
    WITHDRAWN_RUNS: (audit.SCHEMA, None),
}


def start(
    folder: str,
    store: TableStore,
    every: str | None = None,
    options: LoadOptions | None = None,
) -> StreamingQuery:
    """Start a stream that keeps the warehouse in sync with all data in `folder` for listed batches.

    Batches loaded by other means before the stream first started are left unchanged.
    """
    spark = store.spark
    if FACT not in store.tables:
        create_warehouse(store)
    if store.recall("first_streamed_batch") is None:
        with store.update() as update:
            last_loaded = LoadProgress.of(store).loaded
            update.remember(
                first_streamed_batch=(
                    last_loaded.batch_no + 1 if last_loaded else INITIAL_BATCH
                )
            )

    def load_pending_batches() -> None:
        names_df = Staging.from_folder(spark, folder).name_dictionary
        inbox = Staging(
            spark,
            lambda table: (
                store.read(_INBOX_TABLES[table]) if table in _INBOX_TABLES else names_df
            ),
        )
        if LoadProgress.of(store).loaded or inbox.initial().batches:
            # Commit just before the batch that had late rows, leaving a rollback point in case more arrive.
            if late_batch_no := store.recall("last_late_batch"):
                catch_up(
                    store, inbox.between(INITIAL_BATCH, late_batch_no - 1), options
                )
            catch_up(store, inbox, options)

    stream_df = union_all(
        read_table_stream(spark, folder, t).withColumn("source", lit(t))
        for t in _TABLE_KEYS
    )
    return start_table_sink(
        stream_df,
        store,
        TABLES,
        _ingest_into_inbox,
        name="warehouse",
        every=every,
        split_by="source",
        then=load_pending_batches,
    )


def _ingest_into_inbox(update: Transaction, arrived: DataFrame) -> None:
    """Append new, deduplicated rows to the inbox and roll back any loads they invalidate."""
    first_batch_no = update.recall("first_streamed_batch")
    source_min_batches = arrived.groupBy("source").agg(F.min("batch_no")).collect()
    if any(min_batch_no < first_batch_no for _, min_batch_no in source_min_batches):
        log.warning(
            "batches before %d were loaded without this stream, and are skipped",
            first_batch_no,
        )

    def append_new_rows(table: str) -> set[int]:
        incoming = arrived.filter(
            (col("source") == table) & (col("batch_no") >= first_batch_no)
        )
        existing = update.read(_INBOX_TABLES[table], ids=incoming.select("batch_no"))
        duplicate_candidates, unique_rows = split_duplicate_candidates(
            incoming, *_TABLE_KEYS[table]
        )
        deduplicated = unique_rows.unionByName(
            duplicate_candidates.dropDuplicates(_TABLE_KEYS[table])
        )
        appended = update.append(
            _INBOX_TABLES[table],
            deduplicated.join(existing, _TABLE_KEYS[table], "left_anti"),
        )
        return {
            batch_no for (batch_no,) in appended.select("batch_no").distinct().collect()
        }

    changed_batches = set().union(
        *parallel_map(
            update.spark, [table for table, _ in source_min_batches], append_new_rows
        )
    )
    listed_batches = {
        row.batch_no for row in update.read(_INBOX_TABLES[LOAD_BATCHES]).collect()
    }
    last_merged = LoadProgress.of(update).merged
    if late_batches := [
        n
        for n in changed_batches & listed_batches
        if last_merged and n <= last_merged.batch_no
    ]:
        _roll_back_loads(update, min(late_batches))


def _roll_back_loads(update: Transaction, batch_no: int) -> None:
    log.warning("more has arrived for batch %d, which will be loaded again", batch_no)
    snapshot = _find_snapshot_before(update.store, batch_no)
    withdrawn_runs = update.read(audit.RUN_LOG_TABLE).filter(
        col("id_log") > audit.last_id(snapshot)
    )
    update.append(WITHDRAWN_RUNS, withdrawn_runs)
    update.restore([table for table in update.tables if table not in TABLES], snapshot)
    LoadProgress.of(snapshot).save(update)
    update.remember(
        last_change_id=changelog.get_last_id(snapshot), last_late_batch=batch_no
    )


def _find_snapshot_before(store: TableStore, batch_no: int) -> TableReader:
    """Return the latest snapshot that predates the batch and whose data directories all still exist."""
    for revision in range(store.revision, 0, -1):
        snapshot = store.as_of(revision)
        last_merged = LoadProgress.of(snapshot).merged
        if (not last_merged or last_merged.batch_no < batch_no) and _is_readable(
            snapshot
        ):
            return snapshot
    raise LoadPreconditionError(f"every state before batch {batch_no} has been cleared")


def _is_readable(snapshot: TableReader) -> bool:
    try:
        for table in snapshot.tables:
            snapshot.read(table)
    except AnalysisException:
        return False
    return True
