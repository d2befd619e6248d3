"""Quarantine records for rows excluded from the warehouse, with their rejection reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.operators.joins import lookup, split_join_candidates, union_all
from tillhouse.operators.validation import build_reject_records
from tillhouse.sources.entities import ORDER_DETAILS, ORDERS, VALIDATED_ENTITIES, Entity
from tillhouse.sources.staging import Staging
from tillhouse.storage.scratch import materialize

# Invalid rows from the last run, invalid rows from all loaded batches, and valid rows not loaded.
REJECTED_RECORDS_TABLE = "rejected_records"
REJECT_HISTORY_TABLE = "rejected_history"
CLEAN_REJECTS_TABLE = "staging_clean_rechazados"
# Valid rows that violated a constraint in a load with constraint enforcement enabled.
CONSTRAINT_REJECTS_TABLE = "refused_rows"

REJECTS_SCHEMA = (
    "table_name string, batch_no bigint, source_id bigint, error_reason string, raw_data string, "
    "rejection_time timestamp_ntz"
)
CLEAN_REJECTS_SCHEMA = (
    "batch_no bigint, tabla_origen string, identificador bigint, razon_rechazo string, "
    "fecha_rechazo timestamp_ntz"
)

ORDER_WITHOUT_LINES = "orden sin detalle"
LINE_WITHOUT_ORDER = "detalle sin orden"
AMBIGUOUS_LINE = "línea ambigua"


def find_invalid_rows(staging: Staging, entities: Sequence[Entity]) -> DataFrame:
    """Return the distinct invalid rows with all their failure reasons and raw values."""
    rejects = [
        build_reject_records(staging.checked(entity), entity, "batch_no")
        for entity in entities
    ]
    if staging.set_aside is not None:
        rejects.append(staging.set_aside)
    return union_all(rejects).distinct()


def rejected_records(staging: Staging) -> DataFrame:
    """Return the invalid rows of all validated entities with their load timestamp."""
    return find_invalid_rows(staging, VALIDATED_ENTITIES).withColumn(
        "rejection_time", staging.run_ts
    )


def build_clean_rejects(
    staging: Staging, rows: DataFrame, entity: Entity, reason: str
) -> DataFrame:
    """Build quarantine records for rows that passed validation but cannot be loaded."""
    return rows.select(
        "batch_no",
        lit(entity.clean_table).alias("tabla_origen"),
        col(entity.id).alias("identificador"),
        lit(reason).alias("razon_rechazo"),
        staging.run_ts.alias("fecha_rechazo"),
    )


def build_orphan_rejects(
    staging: Staging, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Build quarantine records for orders with no lines and lines with no order in their batch."""
    join_keys = ["order_id", "batch_no"]
    tagged_keys = [
        rows.select(*join_keys, lit(side).alias("side"))
        for side, rows in enumerate([orders, lines])
    ]
    is_unmatched = (F.min("side") == F.max("side")).alias("one_sided")
    match_status = union_all(tagged_keys).groupBy(*join_keys).agg(is_unmatched)
    orphan_keys = materialize(
        match_status.filter("one_sided OR order_id IS NULL OR batch_no IS NULL").select(
            *join_keys
        )
    )

    def select_orphans(rows: DataFrame) -> DataFrame:
        candidates, _ = split_join_candidates(rows, orphan_keys, join_keys)
        return lookup(
            candidates, orphan_keys, join_keys, how="left_semi", nulls_match=True
        )

    orphan_orders = select_orphans(orders)
    orphan_lines = select_orphans(lines)
    return build_clean_rejects(
        staging, orphan_orders, ORDERS, ORDER_WITHOUT_LINES
    ).unionByName(
        build_clean_rejects(staging, orphan_lines, ORDER_DETAILS, LINE_WITHOUT_ORDER)
    )
