"""Append sales to the fact table and query the star schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from tillhouse.functions.measures import extended_amount, row_hash, total
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.numbering import (
    assign_keys_from_positions,
    row_number_in_bucket,
    running_total,
)
from tillhouse.plans.dimensions.calendar import CALENDAR_TABLE
from tillhouse.plans.dimensions.model import (
    CUSTOMER,
    DIMENSIONS,
    PRODUCT,
    STORE,
    UNKNOWN_KEY,
    Dimension,
)
from tillhouse.plans.facts.changelog import CHANGELOG_TABLE
from tillhouse.plans.facts.replay import VERSION_KEY
from tillhouse.plans.facts.rows import (
    MEASURES,
    materialize_sales,
    build_version_lookup,
    with_row_hash,
)
from tillhouse.plans.warehouse.audit import RUN_LOG_TABLE, SUCCESS
from tillhouse.plans.warehouse.schema import FACT
from tillhouse.sources.staging import INITIAL_BATCH
from tillhouse.storage.blocks import BUCKET
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import TableReader, TableStore, Transaction

SURROGATE_KEYS = tuple(dimension.surrogate_key for dimension in DIMENSIONS)

_POSITION = "sale_position"


def keys_by_id(
    dimension: Dimension, table: DataFrame, id_mapping: DataFrame | None
) -> DataFrame:
    """Map source IDs to all their surrogate keys, materialized so joins can be planned by size."""
    return materialize(
        build_version_lookup(dimension, table, id_mapping, [dimension.surrogate_key])
    )


def materialize_with_positions(sales: DataFrame, inserted: Column) -> DataFrame:
    """Materialize bucketed sales, numbering the `inserted` rows within each bucket."""
    renamed = sales.withColumnsRenamed(
        {d.entity.id: d.unresolved_id for d in DIMENSIONS}
    )
    position = row_number_in_bucket(inserted, BUCKET, ["nro_ticket", "order_detail_id"])
    return materialize_sales(
        nullify_resolved_ids(renamed.withColumn(_POSITION, position))
    )


def insert_sales(update: Transaction, sales: DataFrame, last_key: int) -> None:
    """Assign surrogate keys after `last_key` and append the fact rows without repartitioning.

    `sales` must come from `materialize_with_positions`.
    """
    keyed = assign_keys_from_positions(
        sales, "sk_venta", bucket=BUCKET, position=_POSITION, after=last_key
    )
    fact_rows = with_row_hash(keyed).withColumn("inserted_batch", col("batch_no"))
    update.append(FACT, fact_rows, gathered=True)


def nullify_resolved_ids(sales: DataFrame) -> DataFrame:
    """Set resolved source IDs to null, keeping those of unknown members for a later repair."""
    return sales.withColumns(
        {
            d.unresolved_id: when(
                col(d.surrogate_key) == UNKNOWN_KEY, col(d.unresolved_id)
            )
            for d in DIMENSIONS
        }
    )


def sales(store: TableStore, dimensions: Sequence[Dimension] = DIMENSIONS) -> DataFrame:
    """Return the fact table with each dimension's business key, version number and attributes."""
    # The gross amount and row hash make up half of a shuffled row, so shuffle them only when they
    # can't be recomputed from the other columns.
    gross = extended_amount("cantidad_vendida", "precio_unitario")
    measures = (gross if name == "monto_bruto" else name for name in MEASURES)
    derived = {"monto_bruto": gross, "row_hash": row_hash(*measures)}
    overrides = col("unusual")
    has_mismatch = greatest(
        *(~value.eqNullSafe(col(name)) for name, value in derived.items())
    )
    df = store.read(FACT).withColumn("unusual", when(has_mismatch, struct(*derived)))
    for dimension in dimensions:
        members = store.read(dimension.table).select(
            dimension.surrogate_key,
            dimension.business_key,
            col("version").alias(dimension.version_column),
            *dimension.attribute_names,
        )
        df = lookup(df, members, dimension.surrogate_key)
    restored = {
        name: when(overrides.isNull(), derived[name]).otherwise(overrides[name])
        for name in derived
    }
    return df.withColumns(restored).drop("unusual")


def sales_by_version(store: TableStore, *extra_columns: str) -> DataFrame:
    """Return the fact table with business keys and version numbers in place of surrogate keys."""
    return sales(store).select(
        "order_detail_id",
        "inserted_batch",
        "nro_ticket",
        "sk_tiempo",
        *VERSION_KEY,
        *MEASURES,
        "row_hash",
        "last_updated",
        *extra_columns,
    )


def compute_snapshot_totals(snapshots: Mapping[int, TableReader]) -> DataFrame:
    """Compute star schema control totals from the snapshot taken after each given batch."""
    metric_tables = {
        "calendar_days": CALENDAR_TABLE,
        **{f"{d.name}_versions": d.table for d in (STORE, PRODUCT, CUSTOMER)},
        "fact_rows": FACT,
        "changelog_rows": CHANGELOG_TABLE,
    }

    def read_tagged_rows(batch_no: int, table: str) -> DataFrame:
        sale_columns = (
            ("nro_ticket", "monto_neto") if table == FACT else (lit(None), lit(None))
        )
        df = (
            snapshots[batch_no]
            .read(table)
            .select(lit(batch_no), lit(table), *sale_columns)
        )
        return df.toDF("batch_no", "table", "nro_ticket", "monto_neto")

    return (
        union_all(
            read_tagged_rows(batch_no, table)
            for batch_no in snapshots
            for table in metric_tables.values()
        )
        .groupBy(col("batch_no").cast("bigint"))
        .agg(
            *(
                count_if(col("table") == table).alias(name)
                for name, table in metric_tables.items()
            ),
            count_distinct("nro_ticket").alias("tickets"),
            total("monto_neto").alias("net_total"),
        )
    )


def compute_cumulative_totals(store: TableStore) -> DataFrame:
    """Compute control totals after every loaded batch from the batch lineage of the current rows.

    Unlike `compute_snapshot_totals`, this also covers batches loaded together in one pass.
    """
    runs = store.read(RUN_LOG_TABLE).filter(
        col("id_log") > store.recall("runs_before_star")
    )
    changes = store.read(CHANGELOG_TABLE).filter(
        col("id_cambio") > store.recall("changes_before_star")
    )
    fact_rows = store.read(FACT)
    lineage = {
        "runs": runs.filter(col("estado") == SUCCESS).select("batch_no"),
        "calendar_days": store.read(CALENDAR_TABLE).select("added_batch"),
        **{
            f"{d.name}_versions": store.read(d.table).select("opened_batch")
            for d in DIMENSIONS
        },
        "fact_rows": fact_rows.select("inserted_batch"),
        "tickets": fact_rows.groupBy("nro_ticket")
        .agg(F.min("inserted_batch"))
        .drop("nro_ticket"),
        "changelog_rows": changes.select("batch_no"),
    }
    tagged_dfs = [
        df.toDF("batch_no").withColumn("kind", lit(metric))
        for metric, df in lineage.items()
    ]
    # Updates overwrite amounts, so the initial total is the current total minus all logged changes.
    initial_batch = lit(INITIAL_BATCH)
    amount_dfs = [
        store.read(FACT).select(initial_batch, "monto_neto"),
        changes.select(initial_batch, -col("net_change")),
        changes.select("batch_no", "net_change"),
    ]
    counts = (count_if(col("kind") == metric).alias(metric) for metric in lineage)
    batch_deltas = (
        union_all([*tagged_dfs, *(df.toDF("batch_no", "net") for df in amount_dfs)])
        .groupBy("batch_no")
        .agg(*counts, total("net").alias("net_total"))
    )
    running_totals = (
        running_total(name).alias(name) for name in (*lineage, "net_total")
    )
    return (
        batch_deltas.filter("runs > 0").select("batch_no", *running_totals).drop("runs")
    )
