"""The calendar dimension. Its size is bounded because parseable dates end at year 9999."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    lit,
    month,
    sequence,
    year,
)

from tillhouse.functions.dates import to_date_key, season
from tillhouse.sources.staging import INITIAL_BATCH

CALENDAR_TABLE = "dim_tiempo"
CALENDAR_SCHEMA = (
    "sk_tiempo int, fecha_completa date, dia_nro int, mes_nro int, anio_nro int, "
    "temporada string, added_batch bigint"
)


def build_calendar(orders: DataFrame) -> DataFrame:
    """Build one row per day from the first to the last `order_date`; empty if `orders` is empty."""
    date_range = orders.agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    offsets = explode(sequence(lit(0), datediff("last", "first")))
    days = date_range.withColumn("offset", offsets).select(
        date_add("first", "offset").alias("fecha_completa"),
        lit(INITIAL_BATCH).cast("bigint").alias("added_batch"),
    )
    return _with_date_attributes(days)


def find_missing_days(calendar: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the `sales` dates missing from the calendar, with the first batch each appears in."""
    sale_dates = sales.groupBy("order_date").agg(F.min("batch_no"))
    sale_dates = sale_dates.toDF("fecha_completa", "added_batch")
    return _with_date_attributes(
        sale_dates.join(calendar, "fecha_completa", "left_anti")
    )


def _with_date_attributes(days: DataFrame) -> DataFrame:
    day = col("fecha_completa")
    return days.select(
        to_date_key(day).alias("sk_tiempo"),
        day,
        F.day(day).alias("dia_nro"),
        month(day).alias("mes_nro"),
        year(day).alias("anio_nro"),
        season(day).alias("temporada"),
        "added_batch",
    )
