"""Build fact rows from clean orders and lines, using point-in-time joins to the dimensions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    first,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import to_date_key
from tillhouse.functions.measures import extended_amount, row_hash
from tillhouse.operators.joins import lookup, union_all
from tillhouse.plans.dimensions import dictionaries
from tillhouse.plans.dimensions.model import (
    CUSTOMER,
    PRODUCT,
    STORE,
    UNKNOWN_KEY,
    Dimension,
)
from tillhouse.plans.facts.deliveries import TICKET_BATCH_KEY
from tillhouse.sources.staging import INITIAL_BATCH, Staging
from tillhouse.storage.blocks import BUCKET, BlockPartitioning
from tillhouse.storage.scratch import materialize

# The measures of a sale, in the order in which they are hashed.
MEASURES = (
    "cantidad_vendida",
    "precio_unitario",
    "monto_bruto",
    "descuento_aplicado",
    "monto_neto",
)

FACT_BLOCKS = BlockPartitioning("nro_ticket")

_LINE_VALUE_COLUMNS = (
    "quantity",
    "unit_price",
    "discount_pct",
    "discount_amount",
    "net_amount",
)
_VALIDITY_COLUMNS = (
    "from_batch",
    "until_batch",
    "opened_batch",
    "closed_batch",
    "fecha_inicio",
    "fecha_fin",
)


def with_measures(lines: DataFrame) -> DataFrame:
    """Replace the value columns of typed order lines with the five fact measures."""
    measures = {
        "cantidad_vendida": col("quantity"),
        "precio_unitario": col("unit_price"),
        "monto_bruto": extended_amount("quantity", "unit_price"),
        "descuento_aplicado": zeroifnull("discount_amount"),
        "monto_neto": col("net_amount"),
    }
    return lines.withColumns(measures).drop(*_LINE_VALUE_COLUMNS)


def with_gross_amount(sales: DataFrame) -> DataFrame:
    """Recompute `monto_bruto` so that upstream steps can drop it."""
    return sales.withColumn(
        "monto_bruto", extended_amount("cantidad_vendida", "precio_unitario")
    )


def materialize_sales(sales: DataFrame) -> DataFrame:
    """Materialize fact rows compactly, recomputing `monto_bruto` on read."""
    materialized_df = materialize(sales.drop("monto_bruto"), dense=True)
    return with_gross_amount(materialized_df).select(sales.columns)


def with_row_hash(sales: DataFrame) -> DataFrame:
    """Add a change-detection hash of the measure values, independent of their formatting.

    The hash is the widest fact column, so it is best added after shuffles and scratch table writes.
    """
    return sales.withColumn("row_hash", row_hash(*MEASURES))


def build_version_lookup(
    dimension: Dimension,
    versions: DataFrame,
    entries: DataFrame | None,
    output_columns: Sequence[str],
) -> DataFrame:
    """Map each source id to its versions, with their validity ranges and `output_columns`.

    Pre-joining the small tables, the dictionary `entries` and the dimension, leaves only one join
    against sales. `entries` is not needed for a dimension without a dictionary.
    """
    source_id = dimension.entity.id
    business_key = dimension.business_key
    members = versions.filter("version > 0")
    if dimension.dictionary:
        key_history = dictionaries.build_key_history(entries)
        key_history = key_history.withColumnsRenamed(
            {"source_id": source_id, "business_key": business_key}
        )
        members = lookup(key_history, members, business_key, how="inner")
    else:
        full_batch_range = {
            "from_batch": lit(INITIAL_BATCH),
            "until_batch": lit(None).cast("bigint"),
        }
        members = members.withColumns(
            {source_id: col(business_key), **full_batch_range}
        )
    return members.select(source_id, *_VALIDITY_COLUMNS, *output_columns)


def join_dimension_as_of(
    sales: DataFrame, dimension: Dimension, version_lookup: DataFrame
) -> DataFrame:
    """Join the dimension version effective on the sale date, as known after the sale's batch.

    Unmatched sales get the unknown member; the row count is preserved.
    """
    source_id = dimension.entity.id
    unknown_member = dimension.unknown_member
    output_columns = (
        name
        for name in version_lookup.columns
        if name not in (source_id, *_VALIDITY_COLUMNS)
    )
    return (
        lookup(sales, version_lookup, source_id, where=_applies_to_sale())
        .drop(*_VALIDITY_COLUMNS)
        .withColumns(
            {name: coalesce(name, lit(unknown_member[name])) for name in output_columns}
        )
        .withColumnRenamed("version", dimension.version_column)
    )


def collect_version_lists(dimension: Dimension, version_lookup: DataFrame) -> DataFrame:
    """Aggregate a version lookup to one row per id, so it can share a join with other attributes."""
    versions = collect_list(struct(*version_lookup.drop(dimension.entity.id).columns))
    return version_lookup.groupBy(dimension.entity.id).agg(versions.alias("versions"))


def select_version_as_of(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Like `join_dimension_as_of`, for sales already joined to `collect_version_lists` output."""
    fields = sales.schema["versions"].dataType.elementType.names
    matched_version = get(
        F.filter("versions", lambda version: _applies_to_sale(version.getField)), 0
    )
    output_columns = {
        name: coalesce(col("versions")[name], lit(dimension.unknown_member[name]))
        for name in fields
        if name not in _VALIDITY_COLUMNS
    }
    resolved_df = (
        sales.withColumn("versions", matched_version)
        .withColumns(output_columns)
        .drop("versions")
    )
    return resolved_df.withColumnRenamed("version", dimension.version_column)


def _is_visible_to_batch(get_field: Callable[[str], Column]) -> Column:
    batch = col("batch_no")
    is_key_active = (get_field("from_batch") <= batch) & ~(
        get_field("until_batch") <= batch
    ).eqNullSafe(True)
    return is_key_active & (get_field("opened_batch") <= batch)


def _applies_to_sale(get_field: Callable[[str], Column] = col) -> Column:
    batch = col("batch_no")
    order_date = col("order_date")
    is_open = isnull(get_field("closed_batch")) | (get_field("closed_batch") > batch)
    is_effective = (get_field("fecha_inicio") <= order_date) & (
        is_open | (order_date < get_field("fecha_fin"))
    )
    # The initial batch has no history, so its sales match the only version regardless of date.
    return _is_visible_to_batch(get_field) & ((batch == INITIAL_BATCH) | is_effective)


def build_fact_rows(
    staging: Staging,
    orders: DataFrame,
    lines: DataFrame,
    version_lookups: Mapping[Dimension, DataFrame],
    row_count: int,
    extra_rows: DataFrame | None = None,
) -> DataFrame:
    """Build one row per clean line with a same-batch clean order, with source and surrogate keys.

    Lines are joined to products first and orders last, so the output has the fact's partitioning
    and needs no further shuffle. `extra_rows`, fact rows from another batch, share the same
    shuffle, which is sized for `row_count` rows in total.
    """
    ticket_key = ("nro_ticket", "batch_no")

    def pack_into_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(*ticket_key, struct(*df.drop(*ticket_key).columns).alias(name))

    enriched_lines, product_key = _with_products(
        staging, lines.dropna(subset="order_id"), version_lookups[PRODUCT]
    )
    headers = _resolve_header_keys(orders, version_lookups).withColumnRenamed(
        "order_id", "nro_ticket"
    )
    union_inputs = [
        enriched_lines.withColumnRenamed("order_id", "nro_ticket"),
        pack_into_struct(headers, "own_header"),
    ]
    is_fact_row = isnull("own_header") & isnotnull("header")
    if extra_rows is not None:
        union_inputs.append(pack_into_struct(extra_rows, "beside"))
        is_fact_row |= isnotnull("beside")

    header = first("own_header", ignorenulls=True).over(
        Window.partitionBy(BUCKET, *ticket_key)
    )
    sales = to_fact_columns(
        staging,
        FACT_BLOCKS.in_lanes(union_all(union_inputs), row_count)
        .withColumn("header", header)
        .filter(is_fact_row)
        .select("*", "header.*")
        .withColumn(PRODUCT.surrogate_key, product_key)
        .drop("own_header", "header", "periods"),
    )
    if extra_rows is None:
        return sales
    unpacked_columns = {
        name: col("beside")[name] for name in extra_rows.drop(*ticket_key).columns
    }
    for name in unpacked_columns.keys() & sales.columns:
        unpacked_columns[name] = when(isnull("beside"), col(name)).otherwise(
            unpacked_columns[name]
        )
    return sales.withColumns(unpacked_columns).drop("beside")


def _with_products(
    staging: Staging, lines: DataFrame, version_lookup: DataFrame
) -> tuple[DataFrame, Column]:
    """Return lines with their batch's product versions, and a key expression to apply once dated."""
    surrogate_key = PRODUCT.surrogate_key
    order_date = col("order_date")
    if staging.batches[-1].batch_no == INITIAL_BATCH:
        joined_df = lookup(
            lines, version_lookup, "product_id", where=_is_visible_to_batch(col)
        )
        return joined_df.drop(*_VALIDITY_COLUMNS), coalesce(
            surrogate_key, lit(UNKNOWN_KEY)
        )

    def to_validity_period(version: Column) -> Column:
        end_date = when(
            version["closed_batch"] <= col("batch_no"), version["fecha_fin"]
        )
        return struct(
            version[surrogate_key].alias("key"),
            version["fecha_inicio"].alias("start"),
            end_date.alias("end"),
        )

    def contains_order_date(period: Column) -> Column:
        return (period["start"] <= order_date) & (
            period["end"].isNull() | (order_date < period["end"])
        )

    lines_with_versions = lookup(
        lines, materialize(collect_version_lists(PRODUCT, version_lookup)), "product_id"
    )
    visible_versions = F.filter(
        "versions", lambda version: _is_visible_to_batch(version.getField)
    )
    matched_key = get(F.filter("periods", contains_order_date), 0)["key"]
    return (
        lines_with_versions.withColumn(
            "periods", transform(visible_versions, to_validity_period)
        ).drop("versions"),
        coalesce(matched_key, lit(UNKNOWN_KEY)),
    )


def with_headers(
    orders: DataFrame, lines: DataFrame, version_lookups: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Join lines to their orders, resolving customer and store before the join fans out."""
    # Orders and lines scale together. Without the hint, Spark may broadcast the larger side.
    return lookup(
        lines,
        _resolve_header_keys(orders, version_lookups).hint("merge"),
        TICKET_BATCH_KEY,
        how="inner",
    )


def _resolve_header_keys(
    orders: DataFrame, version_lookups: Mapping[Dimension, DataFrame]
) -> DataFrame:
    headers = orders.drop("source_customer_id", "net_amount")
    return join_dimension_as_of(
        join_dimension_as_of(headers, CUSTOMER, version_lookups[CUSTOMER]),
        STORE,
        version_lookups[STORE],
    )


def to_fact_columns(staging: Staging, sales: DataFrame) -> DataFrame:
    return (
        with_measures(sales)
        .withColumns(
            {"sk_tiempo": to_date_key("order_date"), "last_updated": staging.run_ts}
        )
        .withColumnRenamed("order_id", "nro_ticket")
    )


@dataclass(frozen=True)
class FactStats:
    """Row count, batch numbers, and min and max ticket number (if any) of a set of fact rows."""

    rows: int
    batches: list[int]
    tickets: list[int]

    @classmethod
    def of(cls, sales: DataFrame) -> FactStats:
        row_count, batches, *ticket_range = sales.agg(
            count("*"),
            collect_set("batch_no"),
            F.min("nro_ticket"),
            F.max("nro_ticket"),
        ).first()
        return cls(row_count, sorted(batches), ticket_range if row_count else [])
