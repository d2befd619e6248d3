"""Parse raw rows, validate them against their entity's rules, and build reject records."""

from __future__ import annotations

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct, to_json, when

from tillhouse.functions.parsing import parse_date, parse_id, parse_number
from tillhouse.sources.entities import DATE, Entity

REASON_SEPARATOR = " | "


def parse_id_columns(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse the id columns of rows that were read from a file as all strings."""
    return raw_df.withColumns(_ids(entity))


def checked(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse numeric and date columns, and add a `valid` flag and the original row as `sent`."""
    return raw_df.withColumns(_build_parsed_columns(entity)).withColumn(
        "valid", _is_valid(entity)
    )


def build_reject_records(
    checked_df: DataFrame, entity: Entity, *passthrough_columns: str
) -> DataFrame:
    """Build quarantine records for invalid `checked` rows, keeping `passthrough_columns`."""
    return checked_df.filter("NOT valid").select(
        lit(entity.staged_table).alias("table_name"),
        *passthrough_columns,
        col(entity.id).alias("source_id"),
        error_reason(entity).alias("error_reason"),
        raw_row_json().alias("raw_data"),
    )


def raw_row_json() -> Column:
    """Serialize a `checked` row's raw values, including nulls, to JSON for repair and replay."""
    return to_json("sent", {"ignoreNullFields": "false"})


# Cache expressions per entity: every job needs them, and each subexpression costs a JVM call.


@cache
def verdicts(entity: Entity) -> dict[str, Column]:
    """Map each rule's reason to a non-null flag that is true if a `checked` row passes it."""
    return {rule.reason: rule.requires().eqNullSafe(True) for rule in entity.rules}


@cache
def error_reason(entity: Entity) -> Column:
    """Concatenate the reasons of all rules that a `checked` row fails, in rule order."""
    failure_reasons = (
        when(~passed, reason) for reason, passed in verdicts(entity).items()
    )
    return concat_ws(REASON_SEPARATOR, *failure_reasons)


@cache
def _is_valid(entity: Entity) -> Column:
    return reduce(and_, verdicts(entity).values(), lit(True))


@cache
def _build_parsed_columns(entity: Entity) -> dict[str, Column]:
    parsed_columns = {
        name: parse_date(name) if data_type == DATE else parse_number(name, data_type)
        for name, data_type in entity.readings.items()
    }
    return {**parsed_columns, "sent": struct(*entity.columns)}


@cache
def _ids(entity: Entity) -> dict[str, Column]:
    return {name: parse_id(name) for name in entity.id_columns}
