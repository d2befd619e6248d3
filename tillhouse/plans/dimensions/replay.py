"""Rebuild post-load master data from staging for reports that do not persist the star schema."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from tillhouse.plans.cleaning import tables
from tillhouse.plans.dimensions import history
from tillhouse.plans.dimensions.model import Dimension
from tillhouse.sources.entities import CUSTOMERS, PRODUCTS
from tillhouse.sources.staging import Staging

# Expensive customer columns that a report can pass as `skip_cols` when it needs only the
# validity periods or only the version keys, respectively.
SKIP_FOR_PERIODS = ("gender",)
SKIP_FOR_KEYS = ("gender", "registration_date")


def get_clean_rows(
    staging: Staging, dimension: Dimension, skip_cols: Collection[str] = ()
) -> DataFrame:
    """Return the cleaned source rows for a dimension."""
    if dimension.entity is CUSTOMERS:
        return tables.customers(staging, skip_cols)
    return (
        tables.products(staging)
        if dimension.entity is PRODUCTS
        else tables.stores(staging)
    )


def versions(
    staging: Staging, dimension: Dimension, clean_rows: DataFrame | None = None
) -> DataFrame:
    """Build a dimension's SCD2 versions after all batches.

    `clean_rows` defaults to the output of `get_clean_rows` with no columns skipped.
    """
    if clean_rows is None:
        clean_rows = get_clean_rows(staging, dimension)
    return history.versions(
        dimension, history.prepare_source_rows(dimension, clean_rows, staging.run_date)
    )
