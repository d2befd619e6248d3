"""Build each validated entity's clean table. Batches are cleaned independently in a single plan."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tillhouse.functions.measures import is_sold_by_weight, round_up_units
from tillhouse.operators import deliveries
from tillhouse.operators.joins import flag_matching_keys, lookup, join_batch_attributes
from tillhouse.plans.customers import duplicates, gender
from tillhouse.sources.entities import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    STORES,
)
from tillhouse.sources.lookups import NO_CATEGORY
from tillhouse.sources.staging import Staging

_SURVIVOR_COLUMNS = ("customer_code", "gender", "customer_type", "registration_date")


def active_flag() -> Column:
    """Return 1 if the product's `active_flag` is exactly 'Y', otherwise 0."""
    return col("active_flag").eqNullSafe("Y").cast("int")


def products(staging: Staging) -> DataFrame:
    """Return valid products with their category names resolved.

    If `category_name` is null for a whole batch, the column is treated as missing and the names
    are looked up in that batch's categories.
    """
    categorized = staging.raw(PRODUCTS).filter("category_name IS NOT NULL")
    categories = staging.raw(CATEGORIES).selectExpr(
        "batch_no", "category_id", "category_name listed"
    )
    valid = join_batch_attributes(
        staging.valid(PRODUCTS), _flag_present_batches(categorized, "has_names")
    )
    category = when(col("has_names"), col("category_name")).otherwise(col("listed"))
    return lookup(valid, categories.distinct(), ["category_id", "batch_no"]).select(
        "batch_no",
        "product_id",
        "sku",
        "product_name",
        "brand",
        coalesce(category, lit(NO_CATEGORY)).alias("category_name"),
        "unit",
        "unit_cost",
        "list_price",
        active_flag().alias("active_flag"),
    )


def stores(staging: Staging) -> DataFrame:
    """Return valid stores."""
    return staging.valid(STORES).select(
        "batch_no", "store_id", "surface_m2", "city", "province", "opening_date"
    )


def with_load_timestamp(staging: Staging, df: DataFrame) -> DataFrame:
    """Add `fecha_carga`, the load timestamp written with products and stores."""
    return df.withColumn("fecha_carga", staging.run_ts)


def customers(
    staging: Staging, skip_columns: Collection[str] = (), *, by_first_name: bool = False
) -> DataFrame:
    """Return one row per person and batch, with inferred gender and corrected registration date.

    Columns in `skip_columns` are set to null. Skipping `gender` avoids the name dictionary lookup,
    and skipping `registration_date` avoids a scan of the orders.
    """
    if "registration_date" in skip_columns:
        survivors = duplicates.select_oldest_per_person(
            staging.valid_with_repeats(CUSTOMERS), _SURVIVOR_COLUMNS
        )
    else:
        survivors = _cap_registration_at_first_purchase(staging)
    if "gender" not in skip_columns:
        infer_gender = gender.by_first_name if by_first_name else gender.by_any_name
        survivors = infer_gender(survivors, staging.name_dictionary)
    null_columns = {
        name: lit(None).cast(CUSTOMERS.columns[name]) for name in skip_columns
    }
    columns = (name for name in CUSTOMERS.columns if name != "region")
    return survivors.withColumns(null_columns).select("batch_no", *columns)


def _cap_registration_at_first_purchase(staging: Staging) -> DataFrame:
    """Cap each survivor's registration date at the batch's first purchase under any of its ids.

    An order with an invalid amount still counts as evidence of a purchase.
    """
    first_orders = (
        staging.checked(ORDERS)
        .groupBy("customer_id", "batch_no")
        .agg(F.min("order_date").alias("first_visit"))
    )
    survivors = duplicates.select_oldest_per_person(
        staging.valid(CUSTOMERS).join(
            first_orders, ["customer_id", "batch_no"], "left"
        ),
        _SURVIVOR_COLUMNS,
        aggregates=[F.min("first_visit").alias("first_purchase")],
    )
    purchased_on = col("first_purchase")
    registered_on = col("registration_date")
    return survivors.withColumn(
        "registration_date",
        when(purchased_on < registered_on, purchased_on).otherwise(registered_on),
    )


def survivor_ids(
    staging: Staging, clean_customers: DataFrame | None = None
) -> DataFrame:
    """Map each valid customer in a batch to its survivor's id.

    The survivors are the clean customers; pass `clean_customers` if they are already written.
    """
    if clean_customers is None:
        clean_customers = duplicates.select_oldest_per_person(
            staging.valid_with_repeats(CUSTOMERS)
        )
    # Deduplicate last, once the rows have been projected down to their id columns.
    survivor_map = duplicates.build_survivor_map(
        staging.valid_with_repeats(CUSTOMERS), clean_customers
    )
    return deliveries.once(survivor_map, CUSTOMERS.id)


def build_clean_orders(
    staging: Staging, survivor_map: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return valid orders with duplicate customers remapped to survivors; see `survivor_ids`."""
    valid = staging.valid_in_place(ORDERS).selectExpr(
        "batch_no",
        "order_id",
        "order_date",
        "customer_id AS source_customer_id",
        "customer_id",
        "store_id",
        "net_amount",
        *extra_columns,
    )
    return duplicates.remap_to_survivors(valid, survivor_map)


def get_products_sold_by_weight(staging: Staging) -> DataFrame:
    """Return products marked as sold by weight in any batch, with those batches in `weighed_in`."""
    sold_by_weight = staging.raw(PRODUCTS).filter(is_sold_by_weight("unit"))
    return sold_by_weight.groupBy("product_id").agg(
        collect_set("batch_no").alias("weighed_in")
    )


def with_sold_quantity(
    staging: Staging, lines: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Add `sold_quantity`, rounded up unless the batch marks the product as sold by weight.

    A batch without products has no unit information, so its quantities are unchanged. To fetch
    more columns in the same join, add them to the result of `get_products_sold_by_weight` and
    pass it as `products`.
    """
    lines = join_batch_attributes(
        lines, _flag_present_batches(staging.raw(PRODUCTS), "has_products")
    )
    skip_rounding = array_contains("weighed_in", col("batch_no")) | isnull(
        "has_products"
    )
    return (
        lookup(
            lines,
            get_products_sold_by_weight(staging) if products is None else products,
            "product_id",
        )
        .withColumn("sold_quantity", round_up_units("quantity", unless=skip_rounding))
        .drop("weighed_in", "has_products")
    )


def get_batch_units(staging: Staging) -> DataFrame:
    """Return the `unit` of each product in each batch, including invalid products."""
    return staging.raw(PRODUCTS).select("product_id", "batch_no", "unit").distinct()


def with_catalog_unit(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Add the product's latest `unit` from `units` as of each line's batch."""
    return lookup(
        lines,
        _build_unit_history(units),
        "product_id",
        where=deliveries.within_batch_span(),
    )


def _build_unit_history(units: DataFrame) -> DataFrame:
    changed = deliveries.drop_unchanged_records(units, "product_id", ["unit"])
    return deliveries.with_batch_span(changed, "product_id")


def build_clean_order_details(
    staging: Staging, units: DataFrame | None = None
) -> DataFrame:
    """Return valid order lines with unit rounding applied. Amounts are not recomputed.

    Products sold by weight are identified from the `units` catalog if given, otherwise from each
    batch's own products.
    """
    lines = staging.valid_in_place(ORDER_DETAILS)
    skip_rounding = col("weighed")
    if units is None:
        units = staging.raw(PRODUCTS)
        lines = join_batch_attributes(
            lines, _flag_present_batches(units, "has_products")
        )
        skip_rounding |= isnull("has_products")
    else:
        batch_numbers = lit([batch.batch_no for batch in staging.batches]).cast(
            "array<bigint>"
        )
        units = _build_unit_history(units).withColumn(
            "batch_no", explode(batch_numbers)
        )
        units = units.filter(deliveries.within_batch_span())
    lines = flag_matching_keys(
        lines, units.filter(is_sold_by_weight("unit")), "product_id", "weighed"
    )
    return lines.select(
        "batch_no",
        "order_detail_id",
        "order_id",
        "product_id",
        round_up_units("quantity", unless=skip_rounding).alias("quantity"),
        "unit_price",
        "discount_pct",
        zeroifnull("discount_amount").alias("discount_amount"),
        "net_amount",
    )


def _flag_present_batches(df: DataFrame, flag_column: str) -> DataFrame:
    return df.select("batch_no", lit(True).alias(flag_column)).distinct()
