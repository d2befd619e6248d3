"""Append-only run log with one row per batch load attempt."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.frames import literal_frame
from tillhouse.sources.staging import Batch
from tillhouse.storage.tables import TableReader, TableStore, Transaction

log = logging.getLogger(__name__)

RUN_LOG_TABLE = "etl_logs"
SCHEMA = (
    "batch_no bigint, id_log bigint, fecha_carga timestamp_ntz, script_nombre string, "
    "estado string, filas_procesadas bigint, mensaje string, "
    "inserted bigint, updated bigint, unchanged bigint, ambiguous bigint, "
    "new_tickets bigint, absent_tickets bigint"
)
ACTION_COUNTS = ("inserted", "updated", "unchanged", "ambiguous")
TICKET_COUNTS = ("new_tickets", "absent_tickets")

INITIAL_JOB = "initial_load"
INCREMENTAL_JOB = "incremental_load"
REPAIR_JOB = "repair_unknown_members"

SUCCESS = "EXITO"
FAILURE = "ERROR"
MAX_MESSAGE_LENGTH = 4000


@dataclass(frozen=True)
class BatchOutcome:
    """Load status and fact row counts for one batch.

    `absent_tickets` counts the fact table's tickets missing from the batch, if the batch has sales.
    """

    batch: Batch
    message: str
    inserted: int = 0
    updated: int = 0
    unchanged: int = 0
    ambiguous: int = 0
    new_tickets: int = 0
    absent_tickets: int = 0
    state: str = SUCCESS

    def as_row(self, log_id: int, job: str) -> tuple:
        """Return the outcome as a run log row, in schema order."""
        run_fields = (self.batch.batch_no, log_id, self.batch.run_ts, job)
        result_fields = (
            self.state,
            self.inserted + self.updated,
            self.message[:MAX_MESSAGE_LENGTH],
        )
        return (
            *run_fields,
            *result_fields,
            *(getattr(self, name) for name in ACTION_COUNTS + TICKET_COUNTS),
        )


def last_id(store: TableReader) -> int:
    """Return the id of the latest run log row, or 0 if there is none."""
    return store.recall("last_log_id", 0)


def log_outcomes(
    update: Transaction, job: str, outcomes: Sequence[BatchOutcome]
) -> None:
    """Append one row per outcome. A success commits with its load, so it is logged exactly once."""
    last_log_id = last_id(update.store)
    rows = [
        outcome.as_row(log_id, job)
        for log_id, outcome in enumerate(outcomes, last_log_id + 1)
    ]
    update.create(RUN_LOG_TABLE, SCHEMA, keep_existing=True)
    update.append(
        RUN_LOG_TABLE, literal_frame(update.store.spark, rows, SCHEMA).coalesce(1)
    )
    update.remember(last_log_id=last_log_id + len(rows))


def read_incremental_runs(store: TableStore) -> DataFrame:
    """Return the run log rows for incremental load attempts."""
    return store.read(RUN_LOG_TABLE).filter(col("script_nombre") == INCREMENTAL_JOB)


@contextmanager
def failures_logged(store: TableStore, job: str, batch: Batch) -> Iterator[None]:
    """Log any exception raised in the block as a failure of the batch, then re-raise it."""
    try:
        yield
    except Exception as error:
        message = f"{type(error).__name__}: {error}"
        try:
            with store.update() as update:
                log_outcomes(update, job, [BatchOutcome(batch, message, state=FAILURE)])
        except Exception:
            log.exception("the failure could not be written to %s", RUN_LOG_TABLE)
        raise
