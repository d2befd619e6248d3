"""Replay the loads to derive the sales fact from staging, without persisting a star schema.

The steps match those of the persisted loads. A dimension version is identified by business key and
version number instead of by surrogate key, which is equally unique.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.concurrency import side_by_side
from tillhouse.operators.joins import lookup
from tillhouse.plans.cleaning import tables
from tillhouse.plans.dimensions import dictionaries, replay
from tillhouse.plans.dimensions.model import CUSTOMER, DIMENSIONS, PRODUCT, Dimension
from tillhouse.plans.facts import changes
from tillhouse.plans.facts.rows import (
    select_version_as_of,
    to_fact_columns,
    materialize_sales,
    collect_version_lists,
    build_version_lookup,
    with_headers,
)
from tillhouse.sources.entities import ORDER_DETAILS, ORDERS
from tillhouse.sources.staging import INITIAL_BATCH, Staging
from tillhouse.storage.scratch import materialize

VERSION_KEY = tuple(
    name
    for dimension in DIMENSIONS
    for name in (dimension.business_key, dimension.version_column)
)

# Dimension attributes added to sales in addition to the `VERSION_KEY`.
_EXTRA_DIMENSION_COLUMNS = {PRODUCT: ["categoria_nombre"]}


@dataclass(frozen=True)
class MasterData:
    """Lookup data for sales: each dimension's clean rows and its versions by source id.

    `products` holds every product attribute that order lines need, so a single join is enough.
    """

    clean: dict[Dimension, DataFrame]
    by_id: dict[Dimension, DataFrame]
    survivor_ids: DataFrame
    products: DataFrame


def materialize_master_data(staging: Staging) -> MasterData:
    """Materialize the master data of all batches so that joins are planned with accurate sizes."""

    def prepare_clean_rows(dimension: Dimension) -> DataFrame:
        clean_df = replay.get_clean_rows(staging, dimension, replay.SKIP_FOR_PERIODS)
        return materialize(clean_df) if dimension.dictionary else clean_df

    def prepare_version_lookup(dimension: Dimension) -> DataFrame:
        clean_df = clean_futures[dimension].result()
        versions = replay.versions(staging, dimension, clean_df)
        output_columns = (
            dimension.business_key,
            "version",
            *_EXTRA_DIMENSION_COLUMNS.get(dimension, ()),
        )
        entries = dictionaries.build_entries(dimension, clean_df)
        version_lookup = build_version_lookup(
            dimension, versions, entries, output_columns
        )
        return version_lookup if dimension is PRODUCT else materialize(version_lookup)

    def prepare_product_lookup() -> DataFrame:
        versions = collect_version_lists(PRODUCT, lookup_futures[PRODUCT].result())
        return materialize(
            versions.join(
                tables.get_products_sold_by_weight(staging), "product_id", "full"
            )
        )

    with side_by_side(staging.spark) as submit:
        clean_futures = {
            dimension: submit(prepare_clean_rows, dimension) for dimension in DIMENSIONS
        }
        lookup_futures = {
            dimension: submit(prepare_version_lookup, dimension)
            for dimension in DIMENSIONS
        }
        products_future = submit(prepare_product_lookup)
        survivor_ids = materialize(
            tables.survivor_ids(staging, clean_futures[CUSTOMER].result())
        )
    return MasterData(
        {dimension: future.result() for dimension, future in clean_futures.items()},
        {dimension: future.result() for dimension, future in lookup_futures.items()},
        survivor_ids,
        products_future.result(),
    )


def build_incoming_sales(staging: Staging, master_data: MasterData) -> DataFrame:
    """Build the incoming fact rows for the batches in `staging`."""
    orders = changes.flag_resent(
        tables.build_clean_orders(staging, master_data.survivor_ids)
    )
    lines = staging.valid_in_place(ORDER_DETAILS).drop("gross_amount")
    sales = with_headers(orders, lines, master_data.by_id)
    sales = tables.with_sold_quantity(staging, sales, master_data.products)
    normalized_sales = sales.drop("quantity").withColumnRenamed(
        "sold_quantity", "quantity"
    )
    return to_fact_columns(staging, select_version_as_of(normalized_sales, PRODUCT))


def materialize_all_sales(staging: Staging) -> DataFrame:
    """Materialize the output of `build_incoming_sales` for all batches."""
    return _prune_and_materialize(
        build_incoming_sales(staging, materialize_master_data(staging))
    )


def classify_all_batches(staging: Staging) -> DataFrame:
    """Return all fact rows with their change action. Every ticket in the initial batch is new."""
    return changes.classify(materialize_all_sales(staging), VERSION_KEY)


def classify_incremental_batches(staging: Staging) -> DataFrame:
    """Return the fact rows of the incremental batches with their change action."""
    with side_by_side(staging.spark) as submit:
        filtered_staging_future = submit(_drop_initial_only_tickets, staging)
        master_data = materialize_master_data(staging)
    sales = _prune_and_materialize(
        build_incoming_sales(filtered_staging_future.result(), master_data)
    )
    return changes.classify(sales, VERSION_KEY).filter(col("batch_no") > INITIAL_BATCH)


def build_final_fact(staging: Staging) -> DataFrame:
    """Build the fact after all batches, with business keys and the category at the time of sale."""
    return changes.apply_updates(classify_all_batches(staging))


def _prune_and_materialize(sales: DataFrame) -> DataFrame:
    source_id_columns = (dimension.entity.id for dimension in DIMENSIONS)
    return materialize_sales(sales.drop("order_date", *source_id_columns))


def _drop_initial_only_tickets(staging: Staging) -> Staging:
    """Return staging without the initial-batch sales of tickets that are never resent."""
    initial = staging.initial()
    incremental = staging.later()
    shared_ids = (
        incremental.raw(ORDERS)
        .select(ORDERS.id)
        .intersect(initial.raw(ORDERS).select(ORDERS.id))
    )
    resent_ids = materialize(shared_ids)

    def read_filtered_table(name: str) -> DataFrame:
        if name not in (ORDERS.source_table, ORDER_DETAILS.source_table):
            return staging.table(name)
        matched_initial_df = lookup(
            initial.table(name), resent_ids, ORDERS.id, how="left_semi"
        )
        return incremental.table(name).unionByName(matched_initial_df)

    return replace(staging, table=read_filtered_table)
