"""Load a backlog of landed drops in one run, from raw CSV to the star schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillhouse.concurrency import parallel_map
from tillhouse.plans.cleaning.job import reconcile_staged_counts
from tillhouse.plans.landing import records, staging
from tillhouse.plans.options import LoadOptions
from tillhouse.plans.warehouse import audit
from tillhouse.plans.warehouse.incremental import incremental_load
from tillhouse.plans.warehouse.progress import LoadPreconditionError, LoadProgress
from tillhouse.sources.entities import PRODUCTS, VALIDATED_ENTITIES, Entity
from tillhouse.sources.load_types import LoadType
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.tables import TableStore

RECONCILIATION_TABLE = "backlog_account"


def load_backlog(
    store: TableStore,
    files_df: DataFrame,
    run_ts: datetime,
    options: LoadOptions | None = None,
    *,
    name_dictionary: DataFrame | None = None,
) -> audit.BatchOutcome:
    """Load all incremental drops in `files_df` together as the next batch.

    Records are deduplicated by id, keeping the last record of the highest-numbered drop, even if it
    is invalid; the other duplicates are quarantined. Malformed files are logged and skipped.
    Per-entity record counts are then written to `RECONCILIATION_TABLE`.
    """
    progress = LoadProgress.of_loaded(store)
    batch = progress.batch_at(run_ts)
    files_df = files_df.filter(col("load_type") == LoadType.INCREMENTAL)

    def identify_records(entity: Entity) -> records.Identified:
        if entity is PRODUCTS:
            staged_df = materialize(staging.products_with_category(files_df))
        else:
            staged_df = records.as_sent(store.read(entity.staged_table), entity)
        positioned_df = staged_df.withColumn("position", struct("drop_id", "record_no"))
        return records.identify(positioned_df, entity, batch)

    with scratch_scope(store.spark):
        with audit.failures_logged(store, audit.INCREMENTAL_JOB, batch):
            if batch == progress.loaded:
                raise LoadPreconditionError(f"the run of {run_ts} is already loaded")
            staging.stage_files(store, files_df)
            identified_records = parallel_map(
                store.spark, VALIDATED_ENTITIES, identify_records
            )
        staged_batch = records.as_staging(
            store.spark, batch, identified_records, name_dictionary
        )
        (outcome,) = incremental_load(store, staged_batch, options)
    store.write(RECONCILIATION_TABLE, reconcile_staged_counts(store))
    return outcome
