"""Exact sales reports.

Some reports are built from the sales fact. Those that need attributes missing from the star schema,
such as regions, employees or discount rates, read the latest source record of each ticket and line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    equal_null,
    explode_outer,
    rank,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import age, month_start, season
from tillhouse.functions.measures import extended_amount, safe_divide, total, totals
from tillhouse.operators.deliveries import latest
from tillhouse.operators.joins import lookup
from tillhouse.operators.versioning import is_effective_on
from tillhouse.plans.customers import gender
from tillhouse.plans.dimensions import dictionaries, replay
from tillhouse.plans.dimensions.model import CUSTOMER, PRODUCT, STORE, UNKNOWN_KEY
from tillhouse.plans.facts.replay import build_final_fact
from tillhouse.sources.entities import (
    CUSTOMERS,
    EMPLOYEES,
    ORDERS,
    PAYMENT_METHODS,
    PRODUCTS,
    PROMOTIONS,
)
from tillhouse.sources.lookups import NOT_REPORTED, UNKNOWN
from tillhouse.sources.staging import Staging
from tillhouse.storage.scratch import materialize

AGE_BAND_YEARS = 10


def _month() -> Column:
    return month_start("order_date").alias("month_start")


def _get_store_versions(staging: Staging) -> DataFrame:
    return replay.versions(staging, STORE).withColumnRenamed(
        STORE.business_key, "store_id"
    )


def store_sales_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's monthly sales per square meter, using its floor area at time of sale."""
    staging = Staging.from_folder(spark, data_dir)
    tickets = staging.latest_if_valid(ORDERS)
    versions = _get_store_versions(staging)
    return (
        lookup(
            tickets,
            versions,
            "store_id",
            where=is_effective_on("order_date"),
            how="inner",
        )
        .groupBy("store_id", "version", _month(), "superficie_m2")
        .agg(count("*").alias("ticket_count"), *totals("net_amount"))
        .withColumn("net_per_m2", safe_divide("net_amount", "superficie_m2"))
    )


def as_was_closed_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to store versions on closed intervals, which double-counts sales on change dates.

    Shows what a tool that joins with BETWEEN would get, versus the star's half-open intervals.
    """
    staging = Staging.from_folder(spark, data_dir)
    # A store has at most one version per batch, which bounds the size of the collected list.
    history = collect_list(struct("version", "fecha_inicio", "fecha_fin")).alias(
        "history"
    )
    store_histories = _get_store_versions(staging).groupBy("store_id").agg(history)
    order_date = col("order_date")

    def contains_order_date(version: Column) -> Column:
        return order_date.between(
            version["fecha_inicio"], coalesce(version["fecha_fin"], order_date)
        )

    return (
        lookup(staging.latest_if_valid(ORDERS), store_histories, "store_id")
        .withColumn("matches", F.filter("history", contains_order_date))
        .withColumn("match", explode_outer("matches"))
        .select(
            "order_id",
            zeroifnull("match.version").alias("version"),
            "store_id",
            order_date,
            zeroifnull(array_size("matches")).alias("match_count"),
            equal_null(order_date, "match.fecha_fin").alias("on_closing_day"),
        )
    )


def sales_by_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by inferred gender, ten-year age band at purchase, and customer type."""
    staging = Staging.from_folder(spark, data_dir)
    customers = gender.by_any_name(
        staging.latest_valid(CUSTOMERS), staging.name_dictionary
    ).select("customer_id", "gender", "birth_date", "customer_type")
    age_years = col("age")
    age_band = when(age_years >= 0, age_years - age_years % AGE_BAND_YEARS).otherwise(
        UNKNOWN_KEY
    )
    return (
        lookup(staging.latest_if_valid(ORDERS), customers, "customer_id")
        .fillna({"gender": NOT_REPORTED, "customer_type": UNKNOWN})
        .withColumn("age", age("birth_date", "order_date"))
        .groupBy("gender", age_band.alias("age_band"), "customer_type")
        .agg(
            count("*").alias("ticket_count"),
            count_distinct("customer_id").alias("customers"),
            *totals("net_amount"),
        )
        .withColumn("avg_ticket", safe_divide("net_amount", "ticket_count"))
    )


def sales_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees by net sales in each store they sold in, and flag their home store."""
    staging = Staging.from_folder(spark, data_dir)
    employees = latest(staging.raw(EMPLOYEES), "employee_id").selectExpr(
        "employee_id", "employee_name", "role", "store_id AS home_store_id"
    )
    sales = (
        staging.latest_if_valid(ORDERS)
        .dropna(subset=["store_id", "employee_id"])
        .groupBy("store_id", "employee_id")
        .agg(
            count("*").alias("ticket_count"),
            count_distinct("order_date").alias("days_worked"),
            *totals("net_amount"),
        )
    )
    # Each window partition has one row per employee, regardless of the store's sales volume.
    rank_window = Window.partitionBy("store_id").orderBy(desc("net_amount"))
    return lookup(sales, employees, "employee_id").select(
        "store_id",
        "employee_id",
        "employee_name",
        "role",
        (col("home_store_id") == col("store_id")).alias("home_store"),
        "ticket_count",
        "days_worked",
        "net_amount",
        rank().over(rank_window).cast("bigint").alias("sales_rank"),
    )
