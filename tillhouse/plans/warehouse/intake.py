"""Ingestion steps shared by the initial and incremental loads, configured by the load options."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.concurrency import SubmitFn
from tillhouse.operators.joins import union_all
from tillhouse.plans.cleaning import quarantine
from tillhouse.plans.cleaning.job import CleaningJob
from tillhouse.plans.dimensions import labels
from tillhouse.plans.dimensions.model import DIMENSIONS, Dimension
from tillhouse.plans.facts.changes import as_stored_batch
from tillhouse.plans.facts.rows import FACT_BLOCKS, build_fact_rows
from tillhouse.plans.options import LoadOptions
from tillhouse.plans.warehouse import gate
from tillhouse.plans.warehouse.schema import HISTORY_ENTITIES
from tillhouse.sources.entities import ORDER_DETAILS, ORDERS
from tillhouse.sources.staging import Staging
from tillhouse.storage.blocks import BUCKET
from tillhouse.storage.tables import Transaction


class BatchIngestion:
    """Starts cleaning the batches and merging the dimensions that don't track history."""

    def __init__(
        self,
        start: SubmitFn,
        update: Transaction,
        staging: Staging,
        options: LoadOptions,
    ):
        self.staging, self._options = staging, options
        self.clean = CleaningJob(start, update, staging, options, last_batch_only=True)
        self._labels = {
            dimension: start(labels.merge, update, staging, dimension)
            for dimension in (labels.LABEL_DIMENSIONS if options.extended_star else ())
        }

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the clean rows eligible for loading into a dimension and its dictionary."""
        clean_df = self.clean.rows(dimension.entity)
        if self._options.enforce_constraints:
            return gate.validate_members(self.staging, dimension, clean_df).accepted
        return clean_df

    def sales(
        self,
        update: Transaction,
        keys_by_id: Mapping[Dimension, DataFrame],
        existing_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the loadable fact rows unioned with `existing_df`, partitioned by fact bucket."""
        orders_df, lines_df = self.clean.rows(ORDERS), self.clean.rows(ORDER_DETAILS)
        row_count = union_all(
            df.select() for df in (orders_df, lines_df, existing_df) if df is not None
        ).count()
        for dimension, members_future in self._labels.items():
            orders_df = labels.lookup_surrogate_key(
                orders_df, dimension, members_future.result()
            )
        if existing_df is not None:
            source_id_columns = {d.unresolved_id: d.entity.id for d in DIMENSIONS}
            existing_df = as_stored_batch(existing_df).withColumnsRenamed(
                source_id_columns
            )
        if not self._options.enforce_constraints:
            return build_fact_rows(
                self.staging, orders_df, lines_df, keys_by_id, row_count, existing_df
            )
        sales_df = build_fact_rows(
            self.staging, orders_df, lines_df, keys_by_id, row_count
        ).drop(BUCKET)
        valid_df, rejected_df = gate.validate_sales(self.staging, sales_df)
        update.append(quarantine.CONSTRAINT_REJECTS_TABLE, rejected_df)
        combined_df = (
            valid_df if existing_df is None else union_all([valid_df, existing_df])
        )
        return FACT_BLOCKS.in_lanes(combined_df, row_count)

    def keep_records(self, start: SubmitFn, update: Transaction) -> None:
        """Submit appends to the persistent quarantine tables and the raw history tables."""
        staging, cleaning_job = self.staging, self.clean

        def append_reject_history() -> None:
            update.append(
                quarantine.REJECT_HISTORY_TABLE,
                cleaning_job.table(quarantine.REJECTED_RECORDS_TABLE),
            )

        def append_orphan_rejects() -> None:
            orphans_df = quarantine.build_orphan_rejects(
                staging, cleaning_job.rows(ORDERS), cleaning_job.rows(ORDER_DETAILS)
            )
            update.append(quarantine.CLEAN_REJECTS_TABLE, orphans_df)

        def append_constraint_rejects() -> None:
            results = (
                gate.validate_members(staging, d, cleaning_job.rows(d.entity))
                for d in DIMENSIONS
            )
            update.append(
                quarantine.CONSTRAINT_REJECTS_TABLE,
                union_all(result.refused for result in results),
            )

        start(append_reject_history)
        start(append_orphan_rejects)
        if self._options.enforce_constraints:
            update.create(
                quarantine.CONSTRAINT_REJECTS_TABLE,
                quarantine.REJECTS_SCHEMA,
                keep_existing=True,
            )
            start(append_constraint_rejects)
        for entity in HISTORY_ENTITIES if self._options.keep_history else ():
            if entity not in staging.absent:
                start(update.append, entity.source_table, staging.raw(entity))
