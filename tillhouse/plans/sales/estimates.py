"""Approximate sales metrics using sketches, which shuffle fixed-size summaries instead of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    percentile_approx,
    pmod,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    year,
)

from tillhouse.functions.dates import month_start
from tillhouse.operators.joins import union_all
from tillhouse.plans.dimensions.model import UNKNOWN_KEY
from tillhouse.sources.entities import ORDER_DETAILS, ORDERS
from tillhouse.sources.staging import Staging

# A theta sketch of 2^13 hashes is exact up to that many ids, with about 1% error beyond. It keeps
# the lowest hashes, so unlike an HLL sketch its estimate is independent of row order.
SKETCH_BITS = 13

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many products bounds each count's error to 0.025% of the batch's line count.
TRACKED_PRODUCTS = 10_000
TOP_PRODUCTS = 20
SAMPLED_PRODUCTS = 256


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and tickets per month, for each store and for the chain."""
    orders = Staging.from_folder(spark, data_dir).valid_with_repeats(ORDERS)
    metric_columns = {"customers": "customer_id", "tickets": "order_id"}
    sketches = (
        orders.fillna({"store_id": UNKNOWN_KEY})
        .groupBy(month_start("order_date").alias("month_start"), "store_id")
        .agg(
            *(
                theta_sketch_agg(id_column, SKETCH_BITS).alias(name)
                for name, id_column in metric_columns.items()
            )
        )
    )
    scopes = [col("store_id").alias("STORE"), lit(UNKNOWN_KEY).alias("CHAIN")]
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in metric_columns
    )
    return (
        sketches.unpivot(["month_start", *metric_columns], scopes, "scope", "store_id")
        .groupBy("month_start", "scope", "store_id")
        .agg(*estimates)
    )


def approx_ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of ticket value per store and year."""
    tickets = Staging.from_folder(spark, data_dir).latest_if_valid(ORDERS)
    estimates = percentile_approx(
        "net_amount", [*PERCENTILES.values()], PERCENTILE_ACCURACY
    )
    return (
        tickets.fillna({"store_id": UNKNOWN_KEY})
        .groupBy("store_id", year("order_date").alias("order_year"))
        .agg(
            count("*").alias("tickets"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batch's top 20 products by valid line count, using a frequent-items sketch.

    The sketch reports only products whose count exceeds its error bound. If sales are so uniform
    that fewer than 20 qualify, the rest are indistinguishable within that bound, so the remaining
    ranks are filled from a fixed-size sample, each with a lower-bound line count of 1.
    """
    lines = Staging.from_folder(spark, data_dir).valid_with_repeats(ORDER_DETAILS)
    lines = lines.dropna(subset="product_id")
    top_k_args = (lit(TOP_PRODUCTS), lit(TRACKED_PRODUCTS))
    frequent_products = (
        lines.groupBy("batch_no")
        .agg(call_function("approx_top_k", "product_id", *top_k_args).alias("frequent"))
        .select("batch_no", inline("frequent").alias("product_id", "line_count"))
    )
    sampled_products = lines.groupBy(
        "batch_no", pmod(xxhash64("product_id"), SAMPLED_PRODUCTS)
    ).agg(F.min("product_id").alias("product_id"), count("*").alias("lines"))
    batch_window = Window.partitionBy("batch_no")
    top_rank = row_number().over(batch_window.orderBy(desc("line_count"), "product_id"))
    return (
        union_all([frequent_products, sampled_products])
        .groupBy("batch_no", "product_id")
        .agg(
            coalesce(F.max("line_count"), lit(1)).alias("line_count"),
            F.sum("lines").alias("lines"),
        )
        .withColumns(
            {"top_rank": top_rank, "batch_lines": F.sum("lines").over(batch_window)}
        )
        .filter(col("top_rank") <= TOP_PRODUCTS)
        .select("batch_no", "top_rank", "product_id", "line_count", "batch_lines")
    )
