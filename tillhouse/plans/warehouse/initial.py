"""Initial load: build the full star schema from the first batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.concurrency import side_by_side
from tillhouse.plans.dimensions import calendar, dictionaries, history
from tillhouse.plans.dimensions.model import DIMENSIONS, ID_MAPPED_DIMENSIONS, Dimension
from tillhouse.plans.facts.rows import FactStats
from tillhouse.plans.options import DEFAULT_OPTIONS, LoadOptions
from tillhouse.plans.warehouse import audit, star
from tillhouse.plans.warehouse.intake import BatchIngestion
from tillhouse.plans.warehouse.progress import LoadPreconditionError, LoadProgress
from tillhouse.plans.warehouse.schema import reset_star_tables, reset_auxiliary_tables
from tillhouse.sources.entities import ORDERS
from tillhouse.sources.staging import INITIAL_BATCH, Staging
from tillhouse.storage.scratch import scratch_scope
from tillhouse.storage.tables import TableStore, Transaction


def initial_load(
    store: TableStore, staging: Staging, options: LoadOptions = DEFAULT_OPTIONS
) -> audit.BatchOutcome:
    """Clean the initial batch and rebuild the star schema, dictionaries and quarantine from it.

    All tables are committed atomically. Readers see the previous tables until the commit, and keep
    seeing them if the load fails. A rerun produces the same tables, including surrogate keys.
    """
    staging = staging.initial()
    if not staging.batches:
        raise LoadPreconditionError(f"staging has no batch {INITIAL_BATCH}")
    with (
        audit.failures_logged(store, audit.INITIAL_JOB, staging.batches[0]),
        scratch_scope(store.spark),
        store.update() as update,
        side_by_side(store.spark) as start,
    ):
        reset_star_tables(update, options)
        reset_auxiliary_tables(update, options)
        intake = BatchIngestion(start, update, staging, options)
        key_futures = {
            d: start(_write_dimension, update, intake, d) for d in DIMENSIONS
        }
        for dimension in ID_MAPPED_DIMENSIONS:
            start(_write_dictionary, update, intake, dimension)
        intake.keep_records(start, update)
        orders_df = intake.clean.rows(ORDERS)
        start(
            update.append, calendar.CALENDAR_TABLE, calendar.build_calendar(orders_df)
        )

        sales_df = intake.sales(
            update, {d: future.result() for d, future in key_futures.items()}
        )
        sales_df = star.materialize_with_positions(sales_df, inserted=lit(True))
        start(star.insert_sales, update, sales_df, 0)
        ticket_count_future = start(sales_df.select("nro_ticket").distinct().count)
        return _log_run(
            update, staging, FactStats.of(sales_df), ticket_count_future.result()
        )


def _write_dimension(
    update: Transaction, intake: BatchIngestion, dimension: Dimension
) -> DataFrame:
    """Write a dimension and return its lookup from source id to surrogate key."""
    members_df = intake.members(dimension)
    versions_df = history.build_initial_versions(
        history.prepare_source_rows(dimension, members_df, intake.staging.run_date)
    )
    dimension_df = update.append(
        dimension.table, history.build_dimension_table(dimension, versions_df)
    )
    return star.keys_by_id(
        dimension, dimension_df, dictionaries.build_entries(dimension, members_df)
    )


def _write_dictionary(
    update: Transaction, intake: BatchIngestion, dimension: Dimension
) -> None:
    update.append(
        dimension.dictionary,
        dictionaries.build_entries(dimension, intake.members(dimension)),
    )


def _log_run(
    update: Transaction, staging: Staging, stats: FactStats, ticket_count: int
) -> audit.BatchOutcome:
    batch = staging.batches[0]
    message = f"Carga inicial finalizada. {stats.rows} insertadas"
    outcome = audit.BatchOutcome(
        batch, message, inserted=stats.rows, new_tickets=ticket_count
    )
    audit.log_outcomes(update, audit.INITIAL_JOB, [outcome])
    LoadProgress().after([outcome], stats.tickets, staging.fingerprint).save(update)
    return outcome
