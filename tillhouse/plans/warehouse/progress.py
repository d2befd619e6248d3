"""The warehouse load checkpoint, committed together with the tables it describes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from tillhouse.plans.warehouse.audit import BatchOutcome
from tillhouse.sources.staging import Batch
from tillhouse.storage.tables import TableReader, Transaction

_CHECKPOINT_FIELDS = ("merged", "loaded")


class LoadPreconditionError(RuntimeError):
    """Raised when the warehouse state would prevent the job from producing a correct result."""


@dataclass(frozen=True)
class LoadProgress:
    """Checkpoint of the last batch `merged` into the master data and the last one fully `loaded`.

    They differ only after a run fails between its two commits; `revision_before` is the revision it
    started from. `fingerprint` identifies the records of the last drop. The fact table's last
    surrogate key, min and max ticket, and ticket count are stored to avoid a scan on each load.
    """

    merged: Batch | None = None
    loaded: Batch | None = None
    revision_before: int | None = None
    fingerprint: str | None = None
    last_sale_key: int = 0
    tickets: Sequence[int] = ()
    ticket_count: int = 0

    @classmethod
    def of(cls, store: TableReader) -> LoadProgress:
        checkpoint = dict(store.recall("progress", {}))
        for name in filter(checkpoint.get, _CHECKPOINT_FIELDS):
            batch_no, run_ts = checkpoint[name]
            checkpoint[name] = Batch(batch_no, datetime.fromisoformat(run_ts))
        return cls(**checkpoint)

    @classmethod
    def of_loaded(cls, store: TableReader) -> LoadProgress:
        """Read the load progress, raising if the warehouse has not had an initial load."""
        progress = cls.of(store)
        if progress.loaded is None:
            raise LoadPreconditionError(
                f"{store.folder.location} needs an initial load first"
            )
        return progress

    def save(self, update: Transaction) -> None:
        checkpoint = dict(vars(self))
        for name in filter(checkpoint.get, _CHECKPOINT_FIELDS):
            checkpoint[name] = [
                checkpoint[name].batch_no,
                checkpoint[name].run_ts.isoformat(),
            ]
        update.remember(progress=checkpoint)

    @property
    def unfinished(self) -> bool:
        return self.merged != self.loaded

    def require_finished(self) -> None:
        if self.unfinished:
            raise LoadPreconditionError(
                f"the run of {self.merged.run_ts} is unfinished; repeat it first"
            )

    def after(
        self,
        outcomes: Sequence[BatchOutcome],
        ticket_bounds: Sequence[int],
        fingerprint: str | None,
    ) -> LoadProgress:
        """Return the progress after `outcomes`, given the min and max ticket of their sales."""
        all_bounds = [*self.tickets, *ticket_bounds]
        last_batch = outcomes[-1].batch
        return LoadProgress(
            merged=last_batch,
            loaded=last_batch,
            fingerprint=fingerprint,
            last_sale_key=self.last_sale_key
            + sum(outcome.inserted for outcome in outcomes),
            tickets=[min(all_bounds), max(all_bounds)] if all_bounds else [],
            ticket_count=self.ticket_count
            + sum(outcome.new_tickets for outcome in outcomes),
        )

    def batch_at(self, run_ts: datetime) -> Batch:
        """Return the last merged batch if `run_ts` matches it, otherwise the next batch."""
        if run_ts == self.merged.run_ts:
            return self.merged
        self.require_finished()
        if run_ts < self.merged.run_ts:
            raise LoadPreconditionError(
                f"{run_ts} is before the last run, {self.merged.run_ts}"
            )
        return Batch(self.merged.batch_no + 1, run_ts)
