"""The cleaning job: writes the clean tables, lookups and quarantine that both loads read."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from tillhouse.concurrency import SubmitFn, side_by_side
from tillhouse.frames import empty_frame, schema_ddl
from tillhouse.operators.deliveries import latest
from tillhouse.operators.joins import union_all
from tillhouse.plans.cleaning import tables
from tillhouse.plans.cleaning.quarantine import REJECTED_RECORDS_TABLE, rejected_records
from tillhouse.plans.customers.duplicates import (
    get_merged_customers,
    build_cumulative_survivor_maps,
)
from tillhouse.plans.dimensions.labels import LABEL_DIMENSIONS
from tillhouse.plans.options import DEFAULT_OPTIONS, LoadOptions
from tillhouse.sources.entities import (
    CUSTOMERS,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    STORES,
    VALIDATED_ENTITIES,
    Entity,
)
from tillhouse.sources.lookups import build_gender_lookup
from tillhouse.sources.staging import Staging
from tillhouse.storage.blocks import BlockPartitioning
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import TableStore, Transaction

SURVIVOR_MAP_TABLE = "lkp_duplicados"
GENDER_CODES_TABLE = "lkp_genero_codigos"
GIVEN_NAMES_TABLE = "lkp_diccionario_nombres"

# State kept across runs for `full_catalog_units` and `carry_merges`: the latest record per id.
KNOWN_UNITS_TABLE = "lkp_unidades"
CUMULATIVE_SURVIVORS_TABLE = "lkp_duplicados_acumulados"


class CleaningJob:
    """Asynchronously overwrites the clean tables, lookups and rejects.

    Other tables, such as dictionaries, are left unchanged. Reading a table blocks until it is
    written, so a load can proceed with products while the much larger order lines are still being
    cleaned. With `last_batch_only`, the load still receives all batches, but the stored tables end
    up as if only the last batch had been run.
    """

    def __init__(
        self,
        start: SubmitFn,
        transaction: Transaction,
        staging: Staging,
        options: LoadOptions = DEFAULT_OPTIONS,
        *,
        last_batch_only: bool = False,
    ):
        self._start = start
        self._update = transaction
        self._staging = staging
        self._options = options
        self._store_all = not last_batch_only or len(staging.batches) == 1
        self._written: dict[str, Future[DataFrame]] = {}
        by_first_name = options.gender_by_first_name
        self._write_clean(
            CUSTOMERS, lambda: tables.customers(staging, by_first_name=by_first_name)
        )
        self._write_clean(ORDER_DETAILS, self._order_details)
        self._write_clean(
            PRODUCTS,
            lambda: tables.with_load_timestamp(staging, tables.products(staging)),
        )
        self._write_clean(
            STORES, lambda: tables.with_load_timestamp(staging, tables.stores(staging))
        )
        self._write(
            SURVIVOR_MAP_TABLE,
            lambda: tables.survivor_ids(staging, self.rows(CUSTOMERS)),
        )
        self._write_clean(ORDERS, self._orders)
        self._write(REJECTED_RECORDS_TABLE, lambda: rejected_records(staging))
        start(
            lambda: transaction.replace(
                GENDER_CODES_TABLE, build_gender_lookup(staging.spark).coalesce(1)
            )
        )
        start(lambda: transaction.replace(GIVEN_NAMES_TABLE, staging.name_dictionary))

    def table(self, name: str) -> DataFrame:
        """Wait for a table to be written and return the written data."""
        return self._written[name].result()

    def rows(self, entity: Entity) -> DataFrame:
        """Return an entity's clean table once written. It is empty if the entity is absent."""
        return self.table(entity.clean_table)

    def _order_details(self) -> DataFrame:
        staging = self._staging
        use_full_catalog = self._options.full_catalog_units
        if not (use_full_catalog or KNOWN_UNITS_TABLE in self._update.tables):
            return tables.build_clean_order_details(staging)
        batch_units = tables.get_batch_units(staging)
        sold_product_ids = staging.raw(ORDER_DETAILS).select(PRODUCTS.id)
        known_units = self._remember(
            KNOWN_UNITS_TABLE, PRODUCTS, batch_units, needed=sold_product_ids
        )
        return tables.build_clean_order_details(
            staging, known_units.unionByName(batch_units) if use_full_catalog else None
        )

    def _orders(self) -> DataFrame:
        survivors = self.table(SURVIVOR_MAP_TABLE)
        carry_merges = self._options.carry_merges
        if carry_merges or CUMULATIVE_SURVIVORS_TABLE in self._update.tables:
            previous_merges = get_merged_customers(
                self._remember(CUMULATIVE_SURVIVORS_TABLE, CUSTOMERS, survivors)
            )
            if carry_merges:
                batch_numbers = [batch.batch_no for batch in self._staging.batches]
                survivors = build_cumulative_survivor_maps(
                    previous_merges.unionByName(survivors), batch_numbers
                )
        extra_dimensions = LABEL_DIMENSIONS if self._options.extended_star else ()
        # Materialize the few merged customers so the join is planned on their size, not the map's.
        merged_customers = materialize(get_merged_customers(survivors))
        return tables.build_clean_orders(
            self._staging, merged_customers, [dim.entity.id for dim in extra_dimensions]
        )

    def _remember(
        self,
        name: str,
        entity: Entity,
        incoming_df: DataFrame,
        needed: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert into a state table that persists across runs and return its previous contents."""
        self._update.create(
            name,
            schema_ddl(incoming_df),
            BlockPartitioning(entity.id),
            keep_existing=True,
        )
        previous_df = self._update.read(name, needed)
        if entity not in self._staging.absent:
            self._update.upsert(
                name, materialize(latest(incoming_df, entity.id)), entity.id
            )
        return previous_df

    def _write(self, name: str, build_df: Callable[[], DataFrame]) -> None:
        def store_last_batch() -> None:
            is_last_batch = col("batch_no") == self._staging.batches[-1].batch_no
            self._update.replace(name, self.table(name).filter(is_last_batch))

        if self._store_all:
            self._written[name] = self._start(
                lambda: self._update.replace(name, build_df())
            )
        else:
            dense = name in (
                ORDERS.clean_table,
                ORDER_DETAILS.clean_table,
                REJECTED_RECORDS_TABLE,
            )
            self._written[name] = self._start(
                lambda: materialize(build_df(), dense=dense)
            )
            self._start(store_last_batch)

    def _write_clean(self, entity: Entity, build_df: Callable[[], DataFrame]) -> None:
        def create_empty_table() -> DataFrame:
            schema = schema_ddl(build_df())
            self._update.create(entity.clean_table, schema)
            return empty_frame(self._staging.spark, schema)

        if entity in self._staging.absent:
            self._written[entity.clean_table] = self._start(create_empty_table)
        else:
            self._write(entity.clean_table, build_df)


def clean(store: TableStore, staging: Staging) -> None:
    """Clean all batches of `staging` and publish the result without modifying the star schema."""
    with store.update() as transaction, side_by_side(store.spark) as submit:
        CleaningJob(submit, transaction, staging)


def reconcile_batch_counts(store: TableStore, staging: Staging) -> DataFrame:
    """Count the input, clean, rejected and merged rows per batch and table."""
    inputs = (
        _tag_outcome(
            staging.raw(entity).select(entity.id, "batch_no").distinct(), entity, "in"
        )
        for entity in VALIDATED_ENTITIES
    )
    grouped = union_all([*inputs, *_read_row_outcomes(store)]).groupBy(
        "batch_no", "table_name"
    )
    return grouped.agg(*_count_outcomes("in", "clean", "rejected", "merged"))


def reconcile_staged_counts(store: TableStore) -> DataFrame:
    """Count outcomes per table for the records that the last run staged from files.

    Each count is computed independently, and the columns after `rows_staged` sum to it.
    """
    outcomes = _read_row_outcomes(store)
    for entity in VALIDATED_ENTITIES:
        staged = store.read(entity.staged_table).select(*entity.columns)
        outcomes += [
            _tag_outcome(staged, entity, "staged"),
            _tag_outcome(staged.distinct(), entity, "distinct"),
        ]
    return (
        union_all(df.select("table_name", "fate") for df in outcomes)
        .filter(
            col("table_name").isin(
                [entity.staged_table for entity in VALIDATED_ENTITIES]
            )
        )
        .groupBy("table_name")
        .agg(*_count_outcomes("staged", "distinct", "clean", "rejected", "merged"))
        .withColumn("rows_repeated", col("rows_staged") - col("rows_distinct"))
        .drop("rows_distinct")
    )


def _read_row_outcomes(store: TableStore) -> list[DataFrame]:
    return [
        _tag_outcome(
            get_merged_customers(store.read(SURVIVOR_MAP_TABLE)).select("batch_no"),
            CUSTOMERS,
            "merged",
        ),
        store.read(REJECTED_RECORDS_TABLE).selectExpr(
            "batch_no", "table_name", "'rejected' AS fate"
        ),
        *(
            _tag_outcome(store.read(e.clean_table).select("batch_no"), e, "clean")
            for e in VALIDATED_ENTITIES
        ),
    ]


def _tag_outcome(df: DataFrame, entity: Entity, outcome: str) -> DataFrame:
    return df.withColumns(
        {"table_name": lit(entity.staged_table), "fate": lit(outcome)}
    )


def _count_outcomes(*outcomes: str) -> list[Column]:
    return [
        count_if(col("fate") == outcome).alias(f"rows_{outcome}")
        for outcome in outcomes
    ]
