"""Reject rows that would violate a declared constraint before they are written."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from tillhouse.operators.constraints import RowRule, fits_type
from tillhouse.operators.validation import REASON_SEPARATOR, raw_row_json
from tillhouse.plans.dimensions.model import Dimension
from tillhouse.plans.facts.rows import materialize_sales
from tillhouse.plans.warehouse.integrity import CONSTRAINTS
from tillhouse.plans.warehouse.schema import FACT
from tillhouse.sources.entities import MEASURE, MONEY, ORDER_DETAILS
from tillhouse.sources.staging import Staging

_ROW_RULES = {constraints.table: constraints.row_rules for constraints in CONSTRAINTS}
# These two columns are stored in wider types than declared, so unvalidated loads lose no sales.
_FACT_RANGE_RULES = (
    fits_type("cantidad_vendida", MEASURE),
    fits_type("monto_bruto", MONEY),
)


class ValidationResult(NamedTuple):
    """The valid rows, unchanged, and a quarantine record for each rejected row."""

    accepted: DataFrame
    refused: DataFrame


def validate_members(
    staging: Staging, dimension: Dimension, clean_df: DataFrame
) -> ValidationResult:
    """Validate each clean row as a candidate SCD2 version, whether or not it creates one."""
    source_df = _with_original_row(clean_df).withColumn("run_date", staging.run_date)
    source_columns = {column.name: column.source for column in dimension.columns}
    derived_df = source_df.withColumns(dimension.derive())
    rules = _ROW_RULES[dimension.table]
    return _split_valid_and_rejected(
        staging,
        _with_error_reason(derived_df, rules, source_columns),
        dimension.table,
        dimension.entity.id,
    )


def validate_sales(staging: Staging, sales_df: DataFrame) -> ValidationResult:
    """Validate sales, materializing the result so that later steps don't re-evaluate the rules."""
    validated_df = materialize_sales(
        _with_error_reason(sales_df, (*_ROW_RULES[FACT], *_FACT_RANGE_RULES), {})
    )
    with_original_df = validated_df.withColumn("sent", struct(*sales_df.columns))
    return _split_valid_and_rejected(staging, with_original_df, FACT, ORDER_DETAILS.id)


def _with_original_row(df: DataFrame) -> DataFrame:
    return df.withColumn("sent", struct(*df.columns))


def _with_error_reason(
    df: DataFrame, rules: Sequence[RowRule], source_columns: Mapping[str, str]
) -> DataFrame:
    violations = (
        when(rule.broken(col(source_columns.get(rule.column, rule.column))), str(rule))
        for rule in rules
    )
    return df.withColumn("error_reason", concat_ws(REASON_SEPARATOR, *violations))


def _split_valid_and_rejected(
    staging: Staging, validated_df: DataFrame, table: str, source_id_column: str
) -> ValidationResult:
    rejected_df = validated_df.filter("error_reason <> ''").select(
        lit(table).alias("table_name"),
        "batch_no",
        col(source_id_column).alias("source_id"),
        "error_reason",
        raw_row_json().alias("raw_data"),
        staging.run_ts.alias("rejection_time"),
    )
    return ValidationResult(
        validated_df.filter("error_reason = ''").select("sent.*"), rejected_df
    )
