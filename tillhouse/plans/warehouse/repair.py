"""Reassign stored sales from unknown members to late-arriving dimension records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, struct, to_json

from tillhouse.concurrency import side_by_side
from tillhouse.functions.dates import from_date_key, timestamp_ntz_literal
from tillhouse.operators.joins import lookup
from tillhouse.operators.versioning import is_effective_on
from tillhouse.plans.dimensions.model import DIMENSIONS, Dimension
from tillhouse.plans.facts import changelog
from tillhouse.plans.warehouse import audit, star
from tillhouse.plans.warehouse.progress import LoadProgress
from tillhouse.plans.warehouse.schema import FACT, REPAIR_CONFLICTS
from tillhouse.sources.staging import Batch
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.tables import TableStore


def repair_unknown_members(store: TableStore, run_ts: datetime) -> audit.BatchOutcome:
    """Resolve unknown-member keys to the dimension version effective on the sale date, if any.

    Line items are matched by ticket and dimension versions, so the repair must not make distinct
    match keys collide. Rows that would collide are left unchanged, written to `REPAIR_CONFLICTS`
    with their target keys, and counted as ambiguous in the outcome. Only keys and `last_updated`
    change, and the repair is idempotent.
    """
    progress = LoadProgress.of_loaded(store)
    progress.require_finished()
    batch = Batch(progress.loaded.batch_no, run_ts)
    updated_at = timestamp_ntz_literal(run_ts)
    with (
        audit.failures_logged(store, audit.REPAIR_JOB, batch),
        scratch_scope(store.spark),
        store.update() as update,
        side_by_side(store.spark) as submit,
    ):
        candidates = _flag_conflicts(store, _with_target_keys(store))
        conflicts = candidates.filter("conflict")
        repairable = candidates.filter("NOT conflict")
        new_keys = {key: col("target")[key] for key in star.SURROGATE_KEYS}
        repaired = repairable.withColumns({**new_keys, "last_updated": updated_at})
        rejects = conflicts.select(
            "sk_venta", "nro_ticket", "order_detail_id", "present", "target"
        )
        submit(update.amend, FACT, star.nullify_resolved_ids(repaired), "sk_venta")
        submit(
            update.replace,
            REPAIR_CONFLICTS,
            rejects.withColumn("rejection_time", updated_at),
        )
        submit(
            changelog.append,
            update,
            _build_changelog_entries(repairable, batch),
            updated_at,
            audit.REPAIR_JOB,
        )

        repaired_count = repairable.count()
        conflict_count = conflicts.count()
        message = f"Reparación finalizada. {repaired_count} reparadas, {conflict_count} en conflicto"
        outcome = audit.BatchOutcome(
            batch, message, updated=repaired_count, ambiguous=conflict_count
        )
        audit.log_outcomes(update, audit.REPAIR_JOB, [outcome])
    return outcome


def _with_target_keys(store: TableStore) -> DataFrame:
    """Return fact rows with a newly resolvable key, adding `present` and `target` key structs."""
    has_unresolved_id = coalesce(
        *(dimension.unresolved_id for dimension in DIMENSIONS)
    ).isNotNull()
    unresolved = df = materialize(
        store.read(FACT)
        .filter(has_unresolved_id)
        .withColumn("day", from_date_key("sk_tiempo"))
    )

    def build_key_lookup(dimension: Dimension) -> DataFrame:
        source_ids = unresolved.select(dimension.unresolved_id).toDF("source_id")
        id_mapping = (
            store.read(dimension.dictionary, source_ids)
            if dimension.dictionary
            else None
        )
        return star.keys_by_id(
            dimension, store.read(dimension.table), id_mapping
        ).select(
            col(dimension.entity.id).alias(dimension.unresolved_id),
            col(dimension.surrogate_key).alias(f"found_{dimension.surrogate_key}"),
            "fecha_inicio",
            "fecha_fin",
        )

    for dimension in DIMENSIONS:
        joined = lookup(
            df,
            build_key_lookup(dimension),
            dimension.unresolved_id,
            where=is_effective_on("day"),
        )
        df = joined.drop("fecha_inicio", "fecha_fin")
    target_keys = (
        coalesce(f"found_{key}", key).alias(key) for key in star.SURROGATE_KEYS
    )
    key_structs = {
        "present": struct(*star.SURROGATE_KEYS),
        "target": struct(*target_keys),
    }
    return materialize(df.withColumns(key_structs).filter("present <> target"))


def _flag_conflicts(store: TableStore, candidates: DataFrame) -> DataFrame:
    """Add `conflict`: true if a ticket's rows share target keys but differ in current keys."""
    keys = struct(*star.SURROGATE_KEYS)
    unchanged = (
        store.pick(FACT, candidates.select("nro_ticket"))
        .join(candidates, "sk_venta", "left_anti")
        .select("nro_ticket", keys.alias("present"), keys.alias("target"))
    )
    conflict_flags = (
        unchanged.unionByName(candidates.select(unchanged.columns))
        .groupBy("nro_ticket", "target")
        .agg((F.min("present") != F.max("present")).alias("conflict"))
    )
    return materialize(lookup(candidates, conflict_flags, ["nro_ticket", "target"]))


def _build_changelog_entries(repairable: DataFrame, batch: Batch) -> DataFrame:
    keys_json = (to_json(name) for name in ("present", "target"))
    return repairable.select(
        "nro_ticket",
        "order_detail_id",
        lit(batch.batch_no).alias("batch_no"),
        lit(changelog.UPDATE).alias("tipo_cambio"),
        col("row_hash").alias("hash_anterior"),
        col("row_hash").alias("hash_nuevo"),
        lit(1).alias("line_count"),
        lit(0).alias("net_change"),
        format_string("Venta %d reasignada de %s a %s", "sk_venta", *keys_json).alias(
            "detalle"
        ),
    )
