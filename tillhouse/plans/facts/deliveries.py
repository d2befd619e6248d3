"""Join valid order lines with valid order headers from the same batch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.joins import lookup
from tillhouse.sources.entities import ORDER_DETAILS, ORDERS
from tillhouse.sources.staging import Staging

TICKET_BATCH_KEY = ("order_id", "batch_no")


def get_valid_lines(staging: Staging) -> DataFrame:
    """Return valid staged lines, enriched with the date, customer and store from their header."""
    header_cols = ("order_date", "customer_id", "store_id")
    headers = staging.valid(ORDERS).select(*TICKET_BATCH_KEY, *header_cols)
    return lookup(staging.valid(ORDER_DETAILS), headers, TICKET_BATCH_KEY, how="inner")


def get_valid_tickets(staging: Staging) -> DataFrame:
    """Return valid headers that have at least one valid line."""
    tickets_with_lines = (
        staging.valid_with_repeats(ORDER_DETAILS).select(*TICKET_BATCH_KEY).distinct()
    )
    return staging.valid(ORDERS).join(
        tickets_with_lines, list(TICKET_BATCH_KEY), "left_semi"
    )
