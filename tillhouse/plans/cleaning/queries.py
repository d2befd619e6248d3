"""Queries that clean the staged batches and report the quarantined records."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    size,
    when,
)

from tillhouse.concurrency import side_by_side
from tillhouse.functions.measures import (
    extended_amount,
    safe_divide,
    is_sold_by_weight,
    total,
    round_up_units,
)
from tillhouse.operators import deliveries
from tillhouse.operators.joins import union_all
from tillhouse.operators.validation import verdicts
from tillhouse.plans.cleaning import categories, job, quarantine, tables
from tillhouse.sources.entities import (
    CATEGORIES,
    CUSTOMERS,
    MONEY,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    STORES,
    VALIDATED_ENTITIES,
    Entity,
)
from tillhouse.sources.staging import Staging
from tillhouse.storage.tables import TableStore, Transaction


def clean_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning job and reconcile source row counts against the written tables."""
    staging = Staging.from_folder(spark, data_dir)
    store = TableStore.temporary(spark)
    job.clean(store, staging)
    return job.reconcile_batch_counts(store, staging)


@contextmanager
def _with_quarantine(staging: Staging, entity: Entity) -> Iterator[Transaction]:
    """Yield a transaction on a temporary store while writing the entity's rejects concurrently."""
    spark = staging.spark
    with TableStore.temporary(spark).update() as update, side_by_side(spark) as submit:
        table_name = quarantine.REJECTED_RECORDS_TABLE
        submit(
            lambda: update.replace(
                table_name, quarantine.find_invalid_rows(staging, [entity])
            )
        )
        yield update


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch's valid products, typed and categorized, and quarantine invalid rows."""
    staging = Staging.from_folder(spark, data_dir)
    with _with_quarantine(staging, PRODUCTS) as update:
        products = tables.with_load_timestamp(staging, tables.products(staging))
        return update.replace(PRODUCTS.clean_table, products)


def clean_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch's valid stores with typed columns and quarantine invalid rows."""
    staging = Staging.from_folder(spark, data_dir)
    with _with_quarantine(staging, STORES) as update:
        return update.replace(
            STORES.clean_table,
            tables.with_load_timestamp(staging, tables.stores(staging)),
        )


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch's deduplicated customers, along with the survivor map and the rejects."""
    staging = Staging.from_folder(spark, data_dir)
    with _with_quarantine(staging, CUSTOMERS) as update, side_by_side(spark) as submit:
        submit(
            lambda: update.replace(job.SURVIVOR_MAP_TABLE, tables.survivor_ids(staging))
        )
        return update.replace(CUSTOMERS.clean_table, tables.customers(staging))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch's valid orders with surviving customer ids and quarantine invalid rows."""
    staging = Staging.from_folder(spark, data_dir)
    with _with_quarantine(staging, ORDERS) as update:
        orders = tables.build_clean_orders(staging, tables.survivor_ids(staging))
        return update.replace(ORDERS.clean_table, orders)


def clean_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch's valid order lines after unit rounding and quarantine invalid rows."""
    staging = Staging.from_folder(spark, data_dir)
    with _with_quarantine(staging, ORDER_DETAILS) as update:
        return update.replace(
            ORDER_DETAILS.clean_table, tables.build_clean_order_details(staging)
        )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejects of all validated entities, with every failed rule and the original row."""
    rejected = quarantine.rejected_records(Staging.from_folder(spark, data_dir))
    return TableStore.temporary(spark).write(
        quarantine.REJECTED_RECORDS_TABLE, rejected
    )


def orphan_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine valid orders that have no lines and valid lines that have no order."""
    staging = Staging.from_folder(spark, data_dir)
    orphans = quarantine.build_orphan_rejects(
        staging, staging.valid(ORDERS), staging.valid(ORDER_DETAILS)
    )
    return TableStore.temporary(spark).write(quarantine.CLEAN_REJECTS_TABLE, orphans)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each validation rule's failures per batch and table, overall and as the sole failure."""
    staging = Staging.from_folder(spark, data_dir)

    def count_by_failed_rules(entity: Entity) -> DataFrame:
        """Count rows per batch and combination of failed rules, including rows with no failures."""
        pass_flags = {
            f"passed_{i}": passed for i, passed in enumerate(verdicts(entity).values())
        }
        reasons = (
            when(~col(name), rule.reason)
            for name, rule in zip(pass_flags, entity.rules)
        )
        deduplicated = deliveries.once(
            staging.checked(entity).withColumns(pass_flags), entity.id
        )
        return (
            deduplicated.groupBy("batch_no", *pass_flags)
            .count()
            .select(
                "batch_no",
                lit(entity.staged_table).alias("table_name"),
                array_compact(array(*reasons)).alias("failed"),
                "count",
            )
        )

    table_window = Window.partitionBy("batch_no", "table_name")
    row_count = col("count")
    failure_count = size("failed")
    table_totals = {
        "table_rejects": F.sum(when(failure_count > 0, row_count)).over(table_window),
        "table_rows": F.sum(row_count).over(table_window),
    }
    return (
        union_all(map(count_by_failed_rules, VALIDATED_ENTITIES))
        .withColumns(table_totals)
        .withColumn("rule", explode("failed"))
        .groupBy("batch_no", "table_name", "rule")
        .agg(
            F.sum(row_count).alias("failed_rows"),
            F.sum(when(failure_count == 1, row_count).otherwise(0)).alias(
                "sole_failures"
            ),
            *(F.max(name).alias(name) for name in table_totals),
        )
        .withColumn("failure_rate", safe_divide("failed_rows", "table_rows"))
    )


def unit_rounding_full_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply unit rounding using all products received so far, not only those in the line's batch.

    This preserves fractional quantities for products sold by weight that a batch doesn't resend.
    """
    staging = Staging.from_folder(spark, data_dir)
    source_qty = col("quantity")
    sold_qty = round_up_units("quantity", unless=is_sold_by_weight("unit"))
    lines = tables.with_catalog_unit(
        staging.valid(ORDER_DETAILS), tables.get_batch_units(staging)
    )
    return lines.select(
        "batch_no",
        "order_detail_id",
        "unit",
        source_qty.cast(MONEY).alias("quantity_sent"),
        sold_qty.alias("quantity"),
        (sold_qty != source_qty).alias("rounded"),
    )


def unit_rounding_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantity and gross amount that unit rounding adds to each batch during loads.

    Where `weighed` is true, products sold by weight were rounded only because their batch didn't
    resend the product. Those amounts overstate sales.
    """
    staging = Staging.from_folder(spark, data_dir)
    lines = tables.with_sold_quantity(staging, staging.valid(ORDER_DETAILS))
    source_qty = col("quantity")
    sold_qty = col("sold_quantity")
    added_gross = extended_amount(sold_qty, "unit_price") - extended_amount(
        source_qty, "unit_price"
    )
    return (
        tables.with_catalog_unit(
            lines.filter(sold_qty != source_qty), tables.get_batch_units(staging)
        )
        .groupBy(
            "batch_no", is_sold_by_weight("unit").eqNullSafe(True).alias("weighed")
        )
        .agg(
            count("*").alias("rounded_lines"),
            total(sold_qty - source_qty).alias("added_quantity"),
            total(added_gross).alias("added_gross"),
        )
    )


def category_from_name_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category, training on the other products' names, brands and units."""
    staging = Staging.from_folder(spark, data_dir)
    products = deliveries.latest(staging.raw(PRODUCTS), "product_id")
    return categories.predict_categories(products, staging.raw(CATEGORIES))
