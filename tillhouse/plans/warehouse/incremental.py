"""Incremental load: merge new batches into the existing star schema.

Each pass commits twice: first the clean tables and master data, then all sales data together with
the logs. If it fails between commits, the next run rolls back the master data and merges again, so
the same input gets the same keys and corrected input is not mixed with data from the failed run.

A pass processes many batches at the cost of one and produces the same tables as one run per batch.
It reads only the fact partitions for incoming tickets and rewrites only those with updates.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from tillhouse.concurrency import SubmitFn, side_by_side
from tillhouse.operators.joins import union_all
from tillhouse.plans.cleaning import quarantine
from tillhouse.plans.dimensions import calendar, dictionaries, history
from tillhouse.plans.dimensions.model import (
    DIMENSIONS,
    PRODUCT,
    ID_MAPPED_DIMENSIONS,
    Dimension,
)
from tillhouse.plans.facts import absence, changelog, changes
from tillhouse.plans.facts.rows import FactStats
from tillhouse.plans.options import LoadOptions
from tillhouse.plans.warehouse import audit, star
from tillhouse.plans.warehouse.initial import initial_load
from tillhouse.plans.warehouse.intake import BatchIngestion
from tillhouse.plans.warehouse.progress import LoadPreconditionError, LoadProgress
from tillhouse.plans.warehouse.schema import FACT, MASTER_TABLES
from tillhouse.sources.entities import ORDER_DETAILS, ORDERS
from tillhouse.sources.staging import Batch, Staging
from tillhouse.storage.blocks import BUCKET
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.tables import TableStore, Transaction

log = logging.getLogger(__name__)

# Limits the work lost to a failure during a long backfill. Does not affect the output tables.
BATCHES_PER_PASS = 32

NO_SALES_MESSAGE = "Carga finalizada. No se detectaron ventas nuevas en el staging."


def incremental_load(
    store: TableStore,
    staging: Staging,
    options: LoadOptions | None = None,
    *,
    batches_per_pass: int = BATCHES_PER_PASS,
    before_sales: Callable[[TableStore], None] | None = None,
) -> list[audit.BatchOutcome]:
    """Apply the batches in `staging` that follow the last loaded batch, in order.

    `options` defaults to those of the previous run. A failed pass is retried batch by batch, so the
    batches before the failing one are loaded and the error is logged against that batch only.

    `before_sales` is a hook called after a pass commits its dimensions. It can validate them and
    raise to abort the run before any sale references them.
    """
    pending = staging.between(LoadProgress.of_loaded(store).loaded.batch_no + 1)
    options = _resolve_options(store, options)

    def load_batches(first_batch: Batch, last_batch: Batch) -> list[audit.BatchOutcome]:
        log.info("loading batches %d to %d", first_batch.batch_no, last_batch.batch_no)
        with scratch_scope(store.spark):
            staged_batches = pending.between(first_batch.batch_no, last_batch.batch_no)
            prepared = _publish_master_data(store, staged_batches, options)
            if before_sales:
                before_sales(store)
            return _publish_sales(store, prepared, options)

    outcomes = []
    for batches in batched(pending.batches, batches_per_pass):
        if len(batches) > 1:
            try:
                outcomes += load_batches(batches[0], batches[-1])
                continue
            except Exception:
                log.warning(
                    "the pass failed; loading its batches one by one", exc_info=True
                )
        for batch in batches:
            with audit.failures_logged(store, audit.INCREMENTAL_JOB, batch):
                outcomes += load_batches(batch, batch)
    return outcomes


def catch_up(
    store: TableStore, staging: Staging, options: LoadOptions | None = None
) -> list[audit.BatchOutcome]:
    """Load all pending batches, running the initial load first if the warehouse has not had one."""
    options = options or LoadOptions.of(store)
    initial_outcomes = (
        [] if LoadProgress.of(store).loaded else [initial_load(store, staging, options)]
    )
    return initial_outcomes + incremental_load(store, staging, options)


def _resolve_options(store: TableStore, requested: LoadOptions | None) -> LoadOptions:
    previous = LoadOptions.of(store)
    schema_options = {
        name: getattr(previous, name) for name in ("extended_star", "keep_history")
    }
    for name, enabled in schema_options.items():
        if requested and getattr(requested, name) and not enabled:
            raise LoadPreconditionError(
                f"{name} can only be switched on by an initial load"
            )
    return replace(requested or previous, **schema_options)


@dataclass(frozen=True)
class _PreparedLoad:
    """Inputs to the sales phase of a pass. Only `intake` is set if sales files are missing."""

    intake: BatchIngestion
    keys_by_id: dict[Dimension, DataFrame] | None = None
    stored_sales: DataFrame | None = None


def _publish_master_data(
    store: TableStore, staging: Staging, options: LoadOptions
) -> _PreparedLoad:
    progress = LoadProgress.of(store)
    with store.update() as update, side_by_side(store.spark) as start:
        if progress.unfinished:
            update.restore(MASTER_TABLES, store.as_of(progress.revision_before))
        else:
            progress = replace(progress, revision_before=store.revision)
        replace(progress, merged=staging.batches[-1]).save(update)
        base_snapshot = store.as_of(progress.revision_before)

        intake = BatchIngestion(start, update, staging, options)
        dimension_futures = {
            d: start(_merge_dimension, update, intake, d) for d in DIMENSIONS
        }
        for dimension in ID_MAPPED_DIMENSIONS:
            start(_merge_dictionary, update, intake, dimension)
        if staging.absent & {ORDERS, ORDER_DETAILS}:
            return _PreparedLoad(intake)

        def build_key_lookup(dimension: Dimension) -> DataFrame:
            entries_df = None
            if dimension.dictionary:
                sales = (
                    staging.raw(ORDER_DETAILS)
                    if dimension is PRODUCT
                    else get_clean_orders()
                )
                source_ids_df = sales.select(dimension.entity.id).toDF("source_id")
                incoming_df = dictionaries.build_entries(
                    dimension, intake.members(dimension)
                )
                entries_df = base_snapshot.read(
                    dimension.dictionary, source_ids_df
                ).unionByName(incoming_df)
            return star.keys_by_id(
                dimension, dimension_futures[dimension].result(), entries_df
            )

        def get_clean_orders() -> DataFrame:
            return intake.clean.rows(ORDERS)

        key_futures = {
            dimension: start(build_key_lookup, dimension) for dimension in DIMENSIONS
        }
        existing_sales_df = _read_existing_sales(store, get_clean_orders())
        return _PreparedLoad(
            intake, {d: key_futures[d].result() for d in key_futures}, existing_sales_df
        )


def _merge_dimension(
    update: Transaction, intake: BatchIngestion, dimension: Dimension
) -> DataFrame:
    """Upsert the batches' expired and new SCD2 versions, and return the full dimension."""
    if dimension.entity not in intake.staging.absent:
        members_df = intake.members(dimension)
        existing_df = update.read(dimension.table)
        incoming_df = history.prepare_source_rows(
            dimension, members_df, intake.staging.run_date
        )
        expired_df, new_versions_df = history.compute_scd2_changes(
            dimension, existing_df, incoming_df
        )
        update.upsert(
            dimension.table, expired_df, dimension.surrogate_key, new_versions_df
        )
    return update.read(dimension.table)


def _merge_dictionary(
    update: Transaction, intake: BatchIngestion, dimension: Dimension
) -> None:
    if dimension.entity not in intake.staging.absent:
        incoming_df = dictionaries.build_entries(dimension, intake.members(dimension))
        update.upsert(
            dimension.dictionary,
            dictionaries.get_latest_entries(incoming_df),
            "source_id",
        )


def _read_existing_sales(store: TableStore, orders_df: DataFrame) -> DataFrame:
    """Read existing fact rows for incoming tickets, skipping tickets above the stored maximum."""
    max_ticket = max(LoadProgress.of(store).tickets, default=None)
    tickets_df = orders_df.filter(col("order_id") <= max_ticket).selectExpr(
        "order_id AS nro_ticket"
    )
    # An inexact read is safe because rows for other tickets match no incoming row.
    existing_df = store.pick(FACT, tickets_df, exact=False)
    return materialize(existing_df.drop(*changes.UPDATE_ONLY_COLUMNS))


def _publish_sales(
    store: TableStore, prepared: _PreparedLoad, options: LoadOptions
) -> list[audit.BatchOutcome]:
    staging = prepared.intake.staging
    progress = LoadProgress.of(store)
    with store.update() as update, side_by_side(store.spark) as start:
        prepared.intake.keep_records(start, update)
        outcomes, ticket_bounds = [
            audit.BatchOutcome(batch, NO_SALES_MESSAGE) for batch in staging.batches
        ], []
        if prepared.keys_by_id:
            classified_df, stats = _merge_sales(start, update, prepared)
            outcomes = _build_outcomes(
                prepared.intake, classified_df, progress.ticket_count
            )
            ticket_bounds = stats.tickets
        audit.log_outcomes(update, audit.INCREMENTAL_JOB, outcomes)
        progress.after(outcomes, ticket_bounds, staging.fingerprint).save(update)
        options.save(update)
    return outcomes


def _merge_sales(
    start: SubmitFn, update: Transaction, prepared: _PreparedLoad
) -> tuple[DataFrame, FactStats]:
    """Classify incoming sales by CDC action and submit the resulting writes."""
    store = update.store
    staging = prepared.intake.staging
    sales = prepared.intake.sales(update, prepared.keys_by_id, prepared.stored_sales)
    classified_df = _classify_sales(sales)
    is_existing = col("batch_no") == changes.STORED_BATCH
    incoming_df = classified_df.filter(~is_existing)
    stats_future = start(FactStats.of, incoming_df)
    absent_future = start(
        lambda: _find_absent_tickets(store, incoming_df, stats_future.result())
    )
    start(_extend_calendar, update, incoming_df)

    start(lambda: _log_changes(update, staging, classified_df, absent_future.result()))
    merged_df = changes.apply_updates(classified_df)
    inserts_df = merged_df.filter(changes.is_insert())
    start(update.amend, FACT, merged_df.filter(is_existing), "sk_venta")
    start(star.insert_sales, update, inserts_df, LoadProgress.of(store).last_sale_key)
    start(
        update.append,
        quarantine.CLEAN_REJECTS_TABLE,
        changes.build_ambiguous_line_rejects(staging, classified_df),
    )
    return classified_df, stats_future.result()


def _classify_sales(sales: DataFrame) -> DataFrame:
    """Assign CDC actions and positions per bucket. Existing rows are kept only if corrected."""
    actions_df = changes.assign_cdc_actions(
        changelog.with_ticket_totals(sales), star.SURROGATE_KEYS, [BUCKET]
    )
    filtered_df = actions_df.filter(
        (col("batch_no") != changes.STORED_BATCH) | isnotnull("correction")
    )
    is_update = col("action") == changes.UPDATE
    previous_values = {
        name: when(is_update, col(name)) for name in ("hash_anterior", "neto_anterior")
    }
    positioned_df = changelog.with_positions(filtered_df.withColumns(previous_values))
    return changes.with_hashes(
        star.materialize_with_positions(positioned_df, changes.is_insert())
    )


def _extend_calendar(update: Transaction, sales: DataFrame) -> None:
    calendar_df = update.store.read(calendar.CALENDAR_TABLE)
    update.append(
        calendar.CALENDAR_TABLE, calendar.find_missing_days(calendar_df, sales)
    )


def _find_absent_tickets(
    store: TableStore, incoming_df: DataFrame, stats: FactStats
) -> DataFrame:
    combined_df = union_all([incoming_df, changes.as_stored_batch(store.read(FACT))])
    ticket_bounds = [*LoadProgress.of(store).tickets, *stats.tickets]
    return absence.find_lowest_absent(combined_df, stats.batches, ticket_bounds)


def _log_changes(
    update: Transaction,
    staging: Staging,
    classified_df: DataFrame,
    absent_df: DataFrame,
) -> None:
    changelog.append_bucketed(
        update, classified_df, absent_df, staging.run_ts, audit.INCREMENTAL_JOB
    )


def _build_outcomes(
    intake: BatchIngestion, classified_df: DataFrame, existing_ticket_count: int
) -> list[audit.BatchOutcome]:
    tickets_df = classified_df.select(
        "batch_no", "nro_ticket", col("action") == changes.NEW_TICKET
    )
    metric_dfs = [
        classified_df.selectExpr("batch_no", "action AS kind"),
        tickets_df.toDF("batch_no", "nro_ticket", "is_new")
        .distinct()
        .selectExpr("batch_no", "if(is_new, 'new', 'resent') AS kind"),
        intake.clean.rows(ORDERS).selectExpr("batch_no", "'order' AS kind"),
        intake.clean.rows(ORDER_DETAILS).selectExpr("batch_no", "'line' AS kind"),
    ]
    count_rows = union_all(metric_dfs).groupBy("batch_no", "kind").count().collect()

    outcomes = []
    for batch in intake.staging.batches:
        counts = Counter(
            {
                kind: count
                for batch_no, kind, count in count_rows
                if batch_no == batch.batch_no
            }
        )
        inserted = counts[changes.NEW_TICKET] + counts[changes.NEW_LINE]
        updated = counts[changes.UPDATE]
        message = f"Carga incremental finalizada. {inserted} insertadas, {updated} actualizadas"
        outcome = audit.BatchOutcome(
            batch,
            message if counts["order"] and counts["line"] else NO_SALES_MESSAGE,
            inserted,
            updated,
            counts[changes.UNCHANGED],
            counts[changes.AMBIGUOUS],
            new_tickets=counts["new"],
            # A batch with no tickets reports none as absent.
            absent_tickets=(
                existing_ticket_count - counts["resent"]
                if counts["new"] or counts["resent"]
                else 0
            ),
        )
        outcomes.append(outcome)
        existing_ticket_count += outcome.new_tickets
    return outcomes
