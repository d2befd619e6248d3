"""Hash-based change data capture on the sales fact table, for any number of batches in one pass.

A line's match key is its ticket and its three dimension versions. The CDC action for a key depends
only on that key's records in earlier batches. Instead of merging each batch into the whole fact
table in turn, each key's few records are ordered by batch and classified together.

Most tickets appear in only one batch. These are identified from their order headers, and `classify`
skips matching for their lines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnull,
    last,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.functions.measures import row_hash
from tillhouse.operators.deliveries import history_window
from tillhouse.operators.joins import union_all
from tillhouse.plans.cleaning.quarantine import AMBIGUOUS_LINE, build_clean_rejects
from tillhouse.plans.facts.rows import MEASURES
from tillhouse.sources.entities import ORDER_DETAILS
from tillhouse.sources.staging import Staging
from tillhouse.storage.scratch import materialize

NEW_TICKET = "NEW_TICKET"
NEW_LINE = "NEW_LINE"
UPDATE = "UPDATE"
UNCHANGED = "UNCHANGED"
AMBIGUOUS = "AMBIGUOUS"

# Sentinel batch number for stored fact rows, so that they sort before every real batch.
STORED_BATCH = -1

# Columns overwritten by an update. Keys and date keep their originally inserted values.
UPDATED_COLUMNS = (*MEASURES, "row_hash", "last_updated")

# Stored fact columns that are not needed for matching, which compares the row hash instead.
UPDATE_ONLY_COLUMNS = tuple(
    name for name in UPDATED_COLUMNS if name not in ("row_hash", "monto_neto")
)


def flag_resent(orders: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Flag clean orders as `resent` if their ticket is also in another batch or in `stored`."""
    if stored is not None:
        orders = union_all(
            [orders, stored.selectExpr("nro_ticket AS order_id").distinct()]
        )
    is_resent = count("*").over(Window.partitionBy("order_id")) > 1
    return orders.withColumn("resent", is_resent).filter("batch_no IS NOT NULL")


def as_stored_batch(fact: DataFrame) -> DataFrame:
    """Tag stored fact rows with `STORED_BATCH` so that they sort before all incoming batches."""
    return fact.withColumn("batch_no", lit(STORED_BATCH).cast("bigint"))


def classify(
    incoming: DataFrame, version_key: Sequence[str], stored: DataFrame | None = None
) -> DataFrame:
    """Add each row's hash and its CDC action against the fact table as of the preceding batch.

    `incoming` is built from `flag_resent` orders and should be materialized. `stored` holds the
    existing fact rows for the same tickets; they are also returned, as NEW_TICKET in `STORED_BATCH`.

    `action` is set by the first matching rule: NEW_TICKET if no earlier batch has the ticket;
    AMBIGUOUS if the key is duplicated in the batch or in the fact table; NEW_LINE if the key is not
    in the fact table; otherwise UNCHANGED or UPDATE. For the last two, `hash_anterior` and
    `neto_anterior` come from the matched row. `correction` holds the values of the key's latest
    UPDATE, if any; see `apply_updates`.
    """
    incoming = incoming.withColumn("row_hash", lit(None).cast("string"))
    rows_to_match = incoming.filter("resent")
    if stored is not None:
        rows_to_match = union_all([rows_to_match, as_stored_batch(stored)])
    classified = materialize(assign_cdc_actions(rows_to_match, version_key), dense=True)
    single_batch_rows = incoming.filter("NOT resent").withColumn(
        "action", lit(NEW_TICKET)
    )
    return with_hashes(union_all([classified, single_batch_rows]))


def with_hashes(classified: DataFrame) -> DataFrame:
    """Fill in the `row_hash` of incoming rows, which `assign_cdc_actions` leaves null."""
    return classified.withColumn("row_hash", _resolve_row_hash(col))


def _resolve_row_hash(get_column: Callable[[str], Column]) -> Column:
    """Return the stored hash, or compute it for incoming rows, which are hashed after shuffling."""
    return coalesce(get_column("row_hash"), row_hash(*map(get_column, MEASURES)))


def assign_cdc_actions(
    df: DataFrame, version_key: Sequence[str], partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the CDC columns described in `classify` to incoming and `as_stored_batch` rows.

    Requires one shuffle by ticket, or none if `df` is already partitioned by `partition_cols` with
    each ticket's rows colocated.
    """
    ticket_key = [*partition_cols, "nro_ticket"]
    batch_no, is_duplicate, previous_values = map(col, ("batch_no", "repeated", "held"))
    is_new_ticket = batch_no == col("first_batch")
    key_window = history_window(*ticket_key, *version_key)
    current_values = struct(*UPDATED_COLUMNS)
    batch_window = key_window.rangeBetween(Window.currentRow, Window.currentRow)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    # Only a new ticket can insert a duplicate key, which permanently blocks updates to that key.
    # Otherwise the fact table holds the values of the key's latest unambiguous record.
    fact_state_cols = {
        "blocked": first(is_new_ticket & is_duplicate).over(key_window),
        "held": last(when(~is_duplicate, current_values), ignorenulls=True).over(
            preceding_window
        ),
    }
    action = (
        when(is_new_ticket, NEW_TICKET)
        .when(col("blocked") | is_duplicate, AMBIGUOUS)
        .when(previous_values.isNull(), NEW_LINE)
        .when(
            _resolve_row_hash(previous_values.getField) == _resolve_row_hash(col),
            UNCHANGED,
        )
        .otherwise(UPDATE)
    )
    is_matched = col("action").isin(UPDATE, UNCHANGED)
    last_update = max_by(current_values, when(col("action") == UPDATE, batch_no))
    return (
        df.withColumn(
            "first_batch", F.min(batch_no).over(Window.partitionBy(*ticket_key))
        )
        .withColumn("repeated", count("*").over(batch_window) > 1)
        .withColumns(fact_state_cols)
        .withColumn("action", action)
        .select(
            *df.columns,
            "action",
            when(is_matched, _resolve_row_hash(previous_values.getField)).alias(
                "hash_anterior"
            ),
            when(is_matched, previous_values["monto_neto"]).alias("neto_anterior"),
            last_update.over(full_window).alias("correction"),
        )
    )


def is_insert() -> Column:
    """Return a predicate for incoming rows that are classified as inserts into the fact table."""
    return col("action").isin(NEW_TICKET, NEW_LINE) & (col("batch_no") != STORED_BATCH)


def apply_updates(classified: DataFrame) -> DataFrame:
    """Return existing and newly inserted fact rows with their latest update applied."""
    updated_cols = {
        name: coalesce(f"correction.{name}", name) for name in UPDATED_COLUMNS
    }
    new_hash = _resolve_row_hash(col("correction").getField)
    updated_cols["row_hash"] = when(isnull("correction"), col("row_hash")).otherwise(
        new_hash
    )
    return classified.filter(col("action").isin(NEW_TICKET, NEW_LINE)).withColumns(
        updated_cols
    )


def build_ambiguous_line_rejects(staging: Staging, classified: DataFrame) -> DataFrame:
    """Build quarantine entries for lines that cannot be matched to a single fact row."""
    ambiguous_lines = classified.filter(col("action") == AMBIGUOUS)
    return build_clean_rejects(staging, ambiguous_lines, ORDER_DETAILS, AMBIGUOUS_LINE)
