"""Change log for incremental loads of the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    min_by,
    when,
    zeroifnull,
)

from tillhouse.concurrency import side_by_side
from tillhouse.functions.measures import row_hash, total
from tillhouse.operators.joins import union_all
from tillhouse.operators.numbering import (
    assign_keys,
    id_block,
    assign_keys_from_positions,
    row_number_in_bucket,
)
from tillhouse.plans.facts import changes
from tillhouse.plans.facts.rows import MEASURES
from tillhouse.sources.staging import INITIAL_BATCH
from tillhouse.storage.blocks import BUCKET
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import TableReader, Transaction

CHANGELOG_TABLE = "fact_venta_changelog"
SCHEMA = (
    "id_cambio bigint, batch_no bigint, nro_ticket bigint, order_detail_id bigint, "
    "tipo_cambio string, fecha_cambio timestamp_ntz, hash_anterior string, hash_nuevo string, "
    "line_count bigint, net_change decimal(38,2), ejecucion_etl string, detalle string"
)

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"

_POSITION_COLUMN = "entry_position"
# Absent-ticket entries have no incoming row, so they are numbered in a dedicated bucket.
_ABSENT_TICKETS_BUCKET = -1


def entries(classified: DataFrame, absent_tickets: DataFrame) -> DataFrame:
    """Build one log entry per new ticket, new line, updated line and absent ticket."""
    incoming = classified.filter(col("batch_no") > INITIAL_BATCH)
    ticket_entries = _build_new_ticket_entries(_aggregate_new_tickets(incoming))
    return union_all(
        [
            ticket_entries,
            _build_line_entries(incoming),
            _build_absent_ticket_entries(absent_tickets),
        ]
    )


def _build_absent_ticket_entries(absent_tickets: DataFrame) -> DataFrame:
    return absent_tickets.coalesce(1).withColumns(
        {
            "tipo_cambio": lit(DELETE),
            "line_count": lit(0),
            "net_change": lit(0),
            "detalle": lit("Ticket guardado que no figura en este lote"),
        }
    )


def _aggregate_new_tickets(incoming: DataFrame) -> DataFrame:
    first_line_measures = (min_by(name, "order_detail_id") for name in MEASURES)
    return (
        incoming.filter(col("action") == changes.NEW_TICKET)
        .groupBy("nro_ticket", "batch_no")
        .agg(
            F.min("order_detail_id").alias("order_detail_id"),
            row_hash(*first_line_measures).alias("row_hash"),
            count("*").alias("line_count"),
            total("monto_neto").alias("net_change"),
        )
    )


def _build_new_ticket_entries(
    first_lines: DataFrame, *passthrough_cols: str
) -> DataFrame:
    return first_lines.select(
        "nro_ticket",
        "batch_no",
        "order_detail_id",
        lit(INSERT).alias("tipo_cambio"),
        col("row_hash").alias("hash_nuevo"),
        "line_count",
        "net_change",
        concat(lit("Insertadas "), "line_count", lit(" líneas")).alias("detalle"),
        *passthrough_cols,
    )


def _build_line_entries(incoming: DataFrame, *passthrough_cols: str) -> DataFrame:
    is_update = col("action") == changes.UPDATE
    update_detail = concat(lit("Línea corregida; neto anterior "), "neto_anterior")
    detail = when(is_update, update_detail).otherwise(
        "Nueva línea agregada a ticket existente"
    )
    return incoming.filter(col("action").isin(changes.NEW_LINE, changes.UPDATE)).select(
        "nro_ticket",
        "batch_no",
        "order_detail_id",
        when(is_update, UPDATE).otherwise(INSERT).alias("tipo_cambio"),
        "hash_anterior",
        col("row_hash").alias("hash_nuevo"),
        lit(1).alias("line_count"),
        (col("monto_neto") - zeroifnull("neto_anterior")).alias("net_change"),
        detail.alias("detalle"),
        *passthrough_cols,
    )


def get_last_id(store: TableReader) -> int:
    """Return the ID of the latest stored entry, or 0 if there is none."""
    return store.recall("last_change_id", 0)


def append(
    update: Transaction, new_entries: DataFrame, run_ts: Column, job: str
) -> DataFrame:
    """Append entries to the log with the next available IDs and return the written rows."""
    new_entries = materialize(new_entries, dense=True)
    entries_with_ids = assign_keys(
        new_entries,
        "id_cambio",
        spread_by=id_block(coalesce("order_detail_id", "nro_ticket")),
        order_by=["nro_ticket", "order_detail_id", "detalle"],
        after=get_last_id(update.store),
    )
    return _write_entries(update, new_entries, entries_with_ids, run_ts, job)


def with_ticket_totals(sales: DataFrame) -> DataFrame:
    """Add ticket totals to each ticket's first line in each batch. `sales` must be bucketed."""
    ticket_window = Window.partitionBy(BUCKET, "nro_ticket", "batch_no")
    is_first = col("order_detail_id") == F.min("order_detail_id").over(ticket_window)
    totals = {"line_count": count("*"), "net_change": F.sum("monto_neto")}
    return sales.withColumns(
        {name: when(is_first, agg.over(ticket_window)) for name, agg in totals.items()}
    )


def with_positions(classified: DataFrame) -> DataFrame:
    """Add a row number within each bucket to the rows that produce a log entry.

    `classified` must include the columns added by `with_ticket_totals`.
    """
    action = col("action")
    starts_new_ticket = (action == changes.NEW_TICKET) & isnotnull("line_count")
    should_log = starts_new_ticket | action.isin(changes.NEW_LINE, changes.UPDATE)
    is_incremental = col("batch_no") > INITIAL_BATCH
    position = row_number_in_bucket(
        is_incremental & should_log, BUCKET, ["nro_ticket", "order_detail_id"]
    )
    return classified.withColumn(_POSITION_COLUMN, position)


def append_bucketed(
    update: Transaction,
    classified: DataFrame,
    absent_tickets: DataFrame,
    run_ts: Column,
    job: str,
) -> DataFrame:
    """Build and append log entries without shuffling the classified rows.

    `classified` must be the materialized output of `with_positions`.
    """
    rows_to_log = classified.dropna(subset=_POSITION_COLUMN)
    position_cols = (BUCKET, _POSITION_COLUMN)
    absent_entries = _build_absent_ticket_entries(absent_tickets).withColumn(
        BUCKET, lit(_ABSENT_TICKETS_BUCKET)
    )
    new_entries = union_all(
        [
            _build_new_ticket_entries(
                rows_to_log.filter(col("action") == changes.NEW_TICKET), *position_cols
            ),
            _build_line_entries(rows_to_log, *position_cols),
            absent_entries.withColumn(
                _POSITION_COLUMN,
                row_number_in_bucket(lit(True), BUCKET, ["nro_ticket"]),
            ),
        ]
    )
    entries_with_ids = assign_keys_from_positions(
        new_entries,
        "id_cambio",
        bucket=BUCKET,
        position=_POSITION_COLUMN,
        after=get_last_id(update.store),
    )
    return _write_entries(update, new_entries, entries_with_ids, run_ts, job)


def _write_entries(
    update: Transaction,
    new_entries: DataFrame,
    entries_with_ids: DataFrame,
    run_ts: Column,
    job: str,
) -> DataFrame:
    entries_with_audit_cols = entries_with_ids.withColumns(
        {"fecha_cambio": run_ts, "ejecucion_etl": lit(job)}
    )
    with side_by_side(update.spark) as submit:
        count_future = submit(new_entries.count)
        stored = update.append(CHANGELOG_TABLE, entries_with_audit_cols)
    update.remember(last_change_id=get_last_id(update.store) + count_future.result())
    return stored
