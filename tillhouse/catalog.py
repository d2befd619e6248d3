"""Registry of all queries, keyed by name. Each query is a function taking `(spark, data_dir)`."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.cleaning import queries as cleaning
from tillhouse.plans.customers import queries as customers
from tillhouse.plans.dimensions import queries as dimensions
from tillhouse.plans.facts import queries as facts
from tillhouse.plans.landing import queries as landing
from tillhouse.plans.quality import queries as quality
from tillhouse.plans.sales import estimates
from tillhouse.plans.sales import queries as sales
from tillhouse.plans.warehouse import queries as warehouse
from tillhouse.streaming import queries as streams

_MODULES = (
    landing,
    quality,
    cleaning,
    customers,
    dimensions,
    facts,
    warehouse,
    sales,
    estimates,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
