"""Options that extend the standard load behavior."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from tillhouse.storage.tables import TableReader, Transaction


def _option_field(purpose: str) -> bool:
    return field(default=False, metadata={"purpose": purpose})


@dataclass(frozen=True)
class LoadOptions:
    """Load flags, all off by default. A warehouse reuses its last run's options unless overridden.

    Units and merges are persisted from the first run that enables them. The last two options
    change the warehouse schema, so only an initial load can set them.
    """

    full_catalog_units: bool = _option_field(
        "take a product's unit from all deliveries so far"
    )
    carry_merges: bool = _option_field("follow customer merges of earlier batches too")
    gender_by_first_name: bool = _option_field(
        "infer gender from the whole first name only"
    )
    enforce_constraints: bool = _option_field(
        "quarantine rows that would break a declared constraint"
    )
    extended_star: bool = _option_field(
        "add employee, payment method and promotion dimensions"
    )
    keep_history: bool = _option_field(
        "keep the delivered rows, for reports by region and discount"
    )

    @classmethod
    def of(cls, store: TableReader) -> LoadOptions:
        return cls(**store.recall("options", {}))

    def save(self, transaction: Transaction) -> None:
        transaction.remember(options=asdict(self))


DEFAULT_OPTIONS = LoadOptions()
