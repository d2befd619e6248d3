"""Find tickets that are in the fact table but absent from a batch.

Batches contain only new and re-sent tickets, so nearly every stored ticket is absent from them. The
change log records the lowest few ticket numbers as a spot check; fact rows are never deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_set, explode, lit, row_number, sort_array

from tillhouse.frames import literal_frame

MAX_ABSENT_PER_BATCH = 10

# Initial size and growth factor of the ticket range that `find_lowest_absent` scans.
SEARCH_STEP = 4096


def collect_ticket_batches(df: DataFrame) -> DataFrame:
    """Collect the sorted, distinct batch numbers of each `nro_ticket` into `delivered_in`."""
    return df.groupBy("nro_ticket").agg(
        sort_array(collect_set("batch_no")).alias("delivered_in")
    )


def select_lowest_absent(
    ticket_batches: DataFrame, batch_numbers: Sequence[int]
) -> DataFrame:
    """For each batch, return the lowest previously seen ticket numbers that are absent from it.

    `ticket_batches` is the output of `collect_ticket_batches`. Tickets with the same `delivered_in`
    are absent from the same batches, so only the lowest in each group are candidates. Spark applies
    this per-group limit before the shuffle.
    """
    absent_tickets = (
        _limit_to_lowest_tickets(ticket_batches, per="delivered_in")
        .withColumn("batch_no", explode(lit(list(batch_numbers)).cast("array<bigint>")))
        .filter(
            "batch_no > delivered_in[0] AND NOT array_contains(delivered_in, batch_no)"
        )
    )
    return _limit_to_lowest_tickets(
        absent_tickets.select("batch_no", "nro_ticket"), per="batch_no"
    )


def find_lowest_absent(
    df: DataFrame, batch_numbers: Sequence[int], ticket_bounds: Sequence[int]
) -> DataFrame:
    """Compute `select_lowest_absent` while avoiding a full scan of `df` (`nro_ticket`, `batch_no`).

    The search starts at the minimum of `ticket_bounds` and widens until it finds enough tickets or
    reaches the maximum. Files are sorted by ticket, so it usually reads only a few row groups.
    """
    absent_rows, range_size = [], SEARCH_STEP
    while batch_numbers:
        upper_bound = min(min(ticket_bounds) + range_size, max(ticket_bounds))
        ticket_batches = collect_ticket_batches(
            df.filter(col("nro_ticket") <= upper_bound)
        )
        absent_rows = select_lowest_absent(ticket_batches, batch_numbers).collect()
        if len(absent_rows) == MAX_ABSENT_PER_BATCH * len(
            batch_numbers
        ) or upper_bound == max(ticket_bounds):
            break
        range_size *= SEARCH_STEP
    return literal_frame(
        df.sparkSession, absent_rows, "batch_no bigint, nro_ticket bigint"
    )


def _limit_to_lowest_tickets(tickets: DataFrame, per: str) -> DataFrame:
    row_num = row_number().over(Window.partitionBy(per).orderBy("nro_ticket"))
    return (
        tickets.withColumn("place", row_num)
        .filter(col("place") <= MAX_ABSENT_PER_BATCH)
        .drop("place")
    )
