"""Queries that build the dimensions and report on their SCD2 history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    equal_null,
    explode,
    expr,
    greatest,
    inline,
    lag,
    last_day,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from tillhouse.concurrency import parallel_map
from tillhouse.functions.dates import BEGINNING_OF_TIME, month_start
from tillhouse.operators.deliveries import drop_unchanged_records, history_window
from tillhouse.operators.joins import union_all
from tillhouse.plans.cleaning.tables import active_flag
from tillhouse.plans.dimensions import calendar, dictionaries, history, replay
from tillhouse.plans.dimensions.model import (
    CUSTOMER,
    DIMENSIONS,
    PRODUCT,
    STORE,
    Dimension,
)
from tillhouse.plans.facts.deliveries import get_valid_tickets
from tillhouse.sources.entities import ORDERS, PRODUCTS
from tillhouse.sources.staging import INITIAL_BATCH, Staging
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import TableStore

VALIDITY_COLUMNS = ("fecha_inicio", "fecha_fin", "es_actual")

# Source fields whose changes are reported.
TRACKED_FIELDS = {
    CUSTOMER: ("city", "province", "region", "customer_type"),
    PRODUCT: ("unit_cost", "list_price", "product_name", "brand", "active_flag"),
    STORE: ("surface_m2", "city", "province", "store_type"),
}


def dim_calendar_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous calendar spanning the valid orders of the initial batch."""
    orders = Staging.from_folder(spark, data_dir).initial().valid_with_repeats(ORDERS)
    return calendar.build_calendar(orders).drop("added_batch")


def dim_calendar_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the initial calendar with only the missing sales dates from incremental batches."""
    staging = Staging.from_folder(spark, data_dir)
    initial_calendar = calendar.build_calendar(
        staging.initial().valid_with_repeats(ORDERS)
    )
    return initial_calendar.unionByName(
        calendar.find_missing_days(initial_calendar, get_valid_tickets(staging.later()))
    )


def _build_initial_dimension(staging: Staging, dimension: Dimension) -> DataFrame:
    staging = staging.initial()
    # In the initial versions, only customer age depends on the run date.
    run_date = staging.run_date if dimension is CUSTOMER else lit(None)
    source_rows = history.prepare_source_rows(
        dimension, replay.get_clean_rows(staging, dimension), run_date
    )
    versions = materialize(history.build_initial_versions(source_rows))
    key_cols = (dimension.business_key, "version", dimension.surrogate_key)
    return history.build_dimension_table(dimension, versions).select(
        *key_cols, *dimension.attribute_names, *VALIDITY_COLUMNS
    )


def dim_store_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial store dimension, with each store effective from its opening date."""
    return _build_initial_dimension(Staging.from_folder(spark, data_dir), STORE)


def dim_product_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial product dimension, with one row per SKU."""
    return _build_initial_dimension(Staging.from_folder(spark, data_dir), PRODUCT)


def dim_customer_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial customer dimension, with one row per code and ages as of the run date."""
    return _build_initial_dimension(Staging.from_folder(spark, data_dir), CUSTOMER)


def _write_dimension_history(staging: Staging, dimension: Dimension) -> DataFrame:
    unknown_member = history.unknown_member(staging.spark, dimension)
    history_df = union_all(
        [replay.versions(staging, dimension), unknown_member]
    ).select(
        dimension.business_key,
        "version",
        "opened_batch",
        *dimension.attribute_names,
        *VALIDITY_COLUMNS,
    )
    return TableStore.temporary(staging.spark).write(dimension.table, history_df)


def scd2_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer history after all batches, versioned on location changes."""
    return _write_dimension_history(Staging.from_folder(spark, data_dir), CUSTOMER)


def scd2_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product history.

    A category change, or an amount change of more than one cent, creates a new version.
    """
    return _write_dimension_history(Staging.from_folder(spark, data_dir), PRODUCT)


def scd2_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the store history, versioned on floor area or location changes."""
    return _write_dimension_history(Staging.from_folder(spark, data_dir), STORE)


def scd2_product_with_deactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build product history by ID, also tracking name and brand, with gaps for inactive periods."""
    staging = Staging.from_folder(spark, data_dir)
    tracked_cols = ("product_name", "brand", "unit_cost", "list_price")
    products = staging.valid(PRODUCTS).withColumns(
        {"active": active_flag() == 1, "run_date": staging.run_date}
    )
    events = drop_unchanged_records(
        products, "product_id", [when(col("active"), struct(*tracked_cols))]
    )
    window = history_window("product_id")
    is_initial = col("batch_no") == INITIAL_BATCH
    next_active = lead("active").over(window)
    validity_cols = {
        "fecha_inicio": when(is_initial, BEGINNING_OF_TIME).otherwise(col("run_date")),
        "fecha_fin": lead("run_date").over(window),
        "es_actual": next_active.isNull(),
        "closed_by": when(next_active, "UPDATE").when(~next_active, "DEACTIVATE"),
    }
    return (
        events.withColumns(validity_cols)
        .filter("active")
        .select(
            "product_id",
            row_number().over(window).alias("version"),
            *tracked_cols,
            *validity_cols,
        )
    )


def id_dictionary_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer and product ID dictionaries after all batches."""
    staging = Staging.from_folder(spark, data_dir)
    sources = {
        CUSTOMER: replay.get_clean_rows(staging, CUSTOMER, replay.SKIP_FOR_KEYS),
        PRODUCT: staging.valid_with_repeats(PRODUCTS),
    }
    with TableStore.temporary(spark).update() as transaction:

        def write_dictionary(dimension: Dimension) -> DataFrame:
            entries = dictionaries.build_entries(dimension, sources[dimension])
            stored = transaction.replace(
                dimension.dictionary, dictionaries.get_latest_entries(entries)
            )
            return stored.select(lit(dimension.dictionary).alias("dictionary"), "*")

        return union_all(parallel_map(spark, sources, write_dictionary))


def dimension_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless surrogate keys to all dimension versions. Keys are stable across batches."""
    staging = Staging.from_folder(spark, data_dir)

    def build_surrogate_keys(dimension: Dimension) -> DataFrame:
        clean_rows = replay.get_clean_rows(staging, dimension, replay.SKIP_FOR_KEYS)
        versions = replay.versions(staging, dimension, clean_rows)
        version_keys = materialize(
            versions.select(dimension.business_key, "version", "opened_batch")
        )
        return history.build_dimension_table(dimension, version_keys).select(
            lit(dimension.name).alias("dimension"),
            col(dimension.business_key).cast("string").alias("business_key"),
            "version",
            "opened_batch",
            col(dimension.surrogate_key).alias("sk"),
        )

    return union_all(parallel_map(spark, DIMENSIONS, build_surrogate_keys))


def scd2_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, changed and unchanged keys, and post-merge rows, per batch and dimension."""
    staging = Staging.from_folder(spark, data_dir)

    def build_merge_events(dimension: Dimension) -> DataFrame:
        clean_rows = replay.get_clean_rows(staging, dimension, replay.SKIP_FOR_KEYS)
        source_rows = materialize(
            history.prepare_source_rows(dimension, clean_rows, staging.run_date)
        )
        source_events = source_rows.selectExpr(
            "opened_batch AS batch_no", "true AS sent"
        )
        versions = history.versions(dimension, source_rows)
        version_events = versions.selectExpr("opened_batch AS batch_no", "version")
        all_events = union_all([staging.batch_numbers, source_events, version_events])
        return all_events.withColumn("dimension", lit(dimension.name))

    version = col("version")
    cumulative_window = history_window("dimension")
    counts = (
        union_all(parallel_map(spark, DIMENSIONS, build_merge_events))
        .groupBy("batch_no", "dimension")
        .agg(
            count("sent").alias("delivered"),
            count_if(version == 1).alias("new_keys"),
            count_if(version > 1).alias("changed_keys"),
            (count("sent") - count(version)).alias("unchanged_keys"),
        )
    )
    return counts.withColumns(
        {
            "current_rows": F.sum("new_keys").over(cumulative_window),
            "total_rows": F.sum(col("new_keys") + col("changed_keys")).over(
                cumulative_window
            ),
        }
    )


def dimension_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values of master data fields that changed since an ID's previous record."""
    staging = Staging.from_folder(spark, data_dir)

    def compare_with_previous(dimension: Dimension) -> DataFrame:
        fields = TRACKED_FIELDS[dimension]
        id_col = dimension.entity.id
        scd2_cols = {rule.column for rule in dimension.tracked}
        scd2_source_fields = {
            attr.source for attr in dimension.attributes if attr.name in scd2_cols
        }

        def build_comparison(field: str) -> Column:
            return struct(
                lit(field).alias("field"),
                col("earlier")[field].cast("string").alias("old_value"),
                col(field).cast("string").alias("new_value"),
                lit(field in scd2_source_fields).alias("tracked"),
            )

        return (
            staging.valid(dimension.entity)
            .withColumn("earlier", lag(struct(*fields)).over(history_window(id_col)))
            .filter("earlier IS NOT NULL")
            .select(
                lit(dimension.name).alias("entity"),
                col(id_col).alias("entity_id"),
                "batch_no",
                inline(array(*map(build_comparison, fields))),
            )
        )

    return (
        union_all(map(compare_with_previous, DIMENSIONS))
        .filter(~equal_null("old_value", "new_value"))
        .select(
            "entity",
            "entity_id",
            "batch_no",
            "field",
            "old_value",
            "new_value",
            staging.run_date.alias("effective_date"),
            "tracked",
        )
    )


def customers_in_force_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and relocated customers per province as of each month end."""
    staging = Staging.from_folder(spark, data_dir)
    run_dates = [batch.run_ts.date() for batch in staging.batches]
    first_run = lit(min(run_dates, default=None))
    last_run = lit(max(run_dates, default=None))
    # A version is effective at each month end from its start month up to, but excluding, its end month.
    # Pre-aggregate versions with the same month range before exploding to one row per month.
    cohorts = (
        replay.versions(
            staging,
            CUSTOMER,
            replay.get_clean_rows(staging, CUSTOMER, replay.SKIP_FOR_PERIODS),
        )
        .groupBy(
            "provincia_cliente",
            month_start(greatest("fecha_inicio", first_run)).alias("first_month"),
            month_start(least(add_months("fecha_fin", -1), last_run)).alias(
                "last_month"
            ),
        )
        .agg(count("*").alias("size"), count_if(col("version") > 1).alias("moved"))
    )
    months = sequence("first_month", "last_month", expr("INTERVAL 1 MONTH"))
    return (
        cohorts.filter("first_month <= last_month")
        .withColumn("month", explode(months))
        .groupBy(last_day("month").alias("month_end"), "provincia_cliente")
        .agg(F.sum("size").alias("customers"), F.sum("moved").alias("moved_customers"))
    )
