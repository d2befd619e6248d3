"""Queries over `landing_files`, which holds one source CSV file per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from tillhouse.operators.joins import lookup
from tillhouse.operators.validation import checked, parse_id_columns
from tillhouse.plans.landing import staging
from tillhouse.sources.entities import (
    CUSTOMERS,
    ORDER_DETAILS,
    PRODUCTS,
    SUPPLIERS,
    Entity,
)
from tillhouse.sources.staging import LANDING_FILES, read_table
from tillhouse.storage.tables import TableStore


def stage_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every drop's files, and report each entity as LOADED, SKIPPED or ERROR."""
    files = read_table(spark, data_dir, LANDING_FILES)
    store = TableStore.temporary(spark)
    staging.stage_files(store, files)
    return staging.build_drop_report(files, store.read(staging.FILE_LOG_TABLE))


def stage_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all well-formed customer files, with text values unchanged."""
    files = read_table(spark, data_dir, LANDING_FILES)
    return parse_id_columns(staging.read_raw_records(files, CUSTOMERS), CUSTOMERS)


def stage_order_details_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records from all well-formed order line files; unparseable values are null."""
    records = staging.read_raw_records(
        read_table(spark, data_dir, LANDING_FILES), ORDER_DETAILS
    )
    return parse_id_columns(checked(records, ORDER_DETAILS), ORDER_DETAILS).drop(
        "sent", "valid"
    )


def testing_drop_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each testing-drop record that would be quarantined, with all the rules it failed."""
    files = read_table(spark, data_dir, LANDING_FILES)
    rejected_df = staging.validate_testing_drops(TableStore.temporary(spark), files)
    return rejected_df.select(
        "file_id", "record_no", "drop_id", "table_name", "source_id", "error_reason"
    )


def category_fallback_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product record's category and its origin: FILE, LOOKUP or DEFAULT.

    Only a file without a `category_name` column falls back to its drop's `categories.csv`.
    """
    files = read_table(spark, data_dir, LANDING_FILES)
    products = parse_id_columns(staging.products_with_category(files), PRODUCTS)
    return products.select(
        "file_id", "record_no", "product_id", "category_name", "origin"
    )


def supplier_relation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product records per drop whose supplier is null, only in other drops, or in none.

    Suppliers arrive only as files, so the referential integrity check on batches cannot cover them.
    """
    files = read_table(spark, data_dir, LANDING_FILES)

    def count_by_supplier(entity: Entity) -> DataFrame:
        records = parse_id_columns(
            staging.read_raw_records(files, entity, "drop_id"), entity
        )
        return records.groupBy("supplier_id", "drop_id").count()

    suppliers_by_drop = count_by_supplier(SUPPLIERS).withColumnRenamed(
        "count", "in_drop"
    )
    all_suppliers = suppliers_by_drop.groupBy("supplier_id").agg(
        F.sum("in_drop").alias("in_any_drop")
    )
    references = count_by_supplier(PRODUCTS).join(
        suppliers_by_drop, ["supplier_id", "drop_id"], "left"
    )
    issue_type = (
        when(isnull("supplier_id"), "null_refs")
        .when(isnull("in_any_drop"), "dangling_refs")
        .when(isnull("in_drop"), "other_drop_refs")
    )
    issue_counts = (
        F.sum(when(issue_type == name, col("count")).otherwise(0)).alias(name)
        for name in ("null_refs", "other_drop_refs", "dangling_refs")
    )
    return (
        lookup(references, all_suppliers, "supplier_id")
        .groupBy("drop_id")
        .agg(F.sum("count").alias("product_records"), *issue_counts)
    )
