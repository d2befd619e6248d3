"""Queries over staged customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, equal_null

from tillhouse.functions import dates
from tillhouse.operators.deliveries import latest, once
from tillhouse.operators.joins import lookup
from tillhouse.plans.cleaning.tables import survivor_ids
from tillhouse.plans.customers import duplicates, gender
from tillhouse.sources.entities import CUSTOMERS, ORDERS
from tillhouse.sources.staging import Staging


def infer_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each customer's gender by dictionary substring match, falling back to the code."""
    staging = Staging.from_folder(spark, data_dir)
    customers = once(staging.raw(CUSTOMERS), "customer_id")
    return gender.by_any_name(customers, staging.name_dictionary).select(
        "batch_no", "customer_id", "gender", "basis", "entry_no", "overrides_code"
    )


def infer_gender_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer gender from the first name only, avoiding false matches in surnames or longer names."""
    staging = Staging.from_folder(spark, data_dir)
    customers = once(staging.raw(CUSTOMERS), "customer_id")
    return gender.by_first_name(customers, staging.name_dictionary).select(
        "batch_no", "customer_id", "first_name", "gender", "basis"
    )


def gender_from_name_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict gender by training on other customers' codes, to cover names not in a dictionary."""
    customers = Staging.from_folder(spark, data_dir).raw(CUSTOMERS)
    return gender.predict_gender(latest(customers, "customer_id"))


def customer_survivor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid customer to the oldest person among its duplicates in the same batch."""
    customers = Staging.from_folder(spark, data_dir).valid(CUSTOMERS)
    group_size = count("*").alias("group_size")
    survivors = duplicates.select_oldest_per_person(customers, aggregates=[group_size])
    return duplicates.build_survivor_map(customers, survivors, "group_size")


def survivor_map_carried(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer merges across batches to each customer's final survivor."""
    return duplicates.resolve_final_survivors(
        survivor_ids(Staging.from_folder(spark, data_dir))
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all customer ids by person, matching on code or on name and location."""
    customers = Staging.from_folder(spark, data_dir).valid_with_repeats(CUSTOMERS)
    return duplicates.find_identity_groups(customers)


def registration_date_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected dates for customers with an order, in any batch, before they registered."""
    staging = Staging.from_folder(spark, data_dir)
    registrations = staging.latest_valid(CUSTOMERS).select(
        "customer_id", "registration_date"
    )
    daily_orders = staging.latest(ORDERS).groupBy("customer_id", "order_date").count()
    before_registration = col("order_date") < col("registration_date")
    first_purchase = F.min("order_date")
    return (
        lookup(
            daily_orders,
            registrations,
            "customer_id",
            where=before_registration,
            how="inner",
        )
        .groupBy("customer_id", "registration_date")
        .agg(
            first_purchase.alias("corrected_date"),
            datediff("registration_date", first_purchase).alias("days_early"),
            F.sum("count").alias("early_orders"),
        )
    )


def customer_age_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each valid customer's calendar age and day-count age as of the run date."""
    staging = Staging.from_folder(spark, data_dir)
    ages = staging.valid(CUSTOMERS).select(
        "batch_no",
        "customer_id",
        dates.age("birth_date", staging.run_date).alias("age_calendar"),
        dates.age_by_days("birth_date", staging.run_date).alias("age_days"),
    )
    return ages.withColumn("differs", ~equal_null("age_calendar", "age_days"))
