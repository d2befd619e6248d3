"""Raw staging tables for any number of batches, with validated and deduplicated views."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache, cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from tillhouse.frames import empty_frame, literal_frame
from tillhouse.operators import deliveries
from tillhouse.operators.validation import checked
from tillhouse.sources.csv_text import evaluate_once
from tillhouse.sources.entities import ENTITIES, Entity
from tillhouse.sources.lookups import (
    NAME_DICTIONARY_SCHEMA,
    build_default_name_dictionary,
)
from tillhouse.storage.files import Folder

INITIAL_BATCH = 0

LOAD_BATCHES = "load_batches"
NAME_DICTIONARY = "name_dictionary"
LANDING_FILES = "landing_files"

SCHEMAS = {
    LOAD_BATCHES: "batch_no bigint, run_ts timestamp_ntz",
    NAME_DICTIONARY: NAME_DICTIONARY_SCHEMA,
    LANDING_FILES: (
        "file_id bigint, drop_id bigint, load_type string, file_name string, content string"
    ),
    **{entity.source_table: entity.raw_schema for entity in ENTITIES},
}


class Batch(NamedTuple):
    """A batch number and its load timestamp in local time."""

    batch_no: int
    run_ts: datetime


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or directory `<folder>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


@dataclass(frozen=True)
class Staging:
    """Raw source rows, each tagged with its `batch_no`.

    IDs are never null, and rows with the same ID and batch are exact duplicates. `set_aside` holds
    quarantine entries for records rejected before staging. Entities in `absent` are known to be
    empty, which lets loads skip some work. `fingerprint` identifies the file drop.
    """

    spark: SparkSession
    table: Callable[[str], DataFrame]
    set_aside: DataFrame | None = None
    absent: frozenset[Entity] = frozenset()
    fingerprint: str | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Staging:
        """Create staging from a folder of Parquet tables, opening each lazily on first use."""

        @cache
        def get_table(name: str) -> DataFrame:
            if name == NAME_DICTIONARY and not Folder(spark, folder).exists(
                f"{name}.parquet"
            ):
                return build_default_name_dictionary(spark)
            return read_table(spark, folder, name)

        return cls(spark, get_table)

    @classmethod
    def from_frames(
        cls,
        spark: SparkSession,
        batches: Iterable[Batch],
        entity_dfs: Mapping[Entity, DataFrame],
        *,
        name_dictionary: DataFrame | None = None,
        set_aside: DataFrame | None = None,
    ) -> Staging:
        """Create staging from one DataFrame per delivered entity, matching its `raw_schema`."""
        table_dfs = {entity.source_table: df for entity, df in entity_dfs.items()}
        table_dfs[LOAD_BATCHES] = literal_frame(spark, batches, SCHEMAS[LOAD_BATCHES])
        if name_dictionary is None:
            name_dictionary = build_default_name_dictionary(spark)
        table_dfs[NAME_DICTIONARY] = name_dictionary

        def get_table(name: str) -> DataFrame:
            return (
                table_dfs[name]
                if name in table_dfs
                else empty_frame(spark, SCHEMAS[name])
            )

        return cls(
            spark, get_table, set_aside, frozenset(ENTITIES).difference(entity_dfs)
        )

    def between(self, first: int, last: int | None = None) -> Staging:
        """Filter the scans to batches `first` through `last` inclusive. `last` is optional."""
        batch_no = col("batch_no")
        in_range = batch_no >= first if last is None else batch_no.between(first, last)

        @cache
        def get_table(name: str) -> DataFrame:
            df = self.table(name)
            return df if name == NAME_DICTIONARY else df.filter(in_range)

        quarantine_df = (
            None if self.set_aside is None else self.set_aside.filter(in_range)
        )
        return replace(self, table=get_table, set_aside=quarantine_df)

    def initial(self) -> Staging:
        return self.between(INITIAL_BATCH, INITIAL_BATCH)

    def later(self) -> Staging:
        return self.between(INITIAL_BATCH + 1)

    @cached_property
    def batches(self) -> list[Batch]:
        """The sorted batches, collected from the control table (one row per load)."""
        return sorted({Batch(*row) for row in self.table(LOAD_BATCHES).collect()})

    @cached_property
    def run_ts(self) -> Column:
        """A column expression that maps each row's `batch_no` to its load timestamp."""
        batch_numbers = lit([batch.batch_no for batch in self.batches])
        timestamps = lit([batch.run_ts.isoformat() for batch in self.batches])
        ts_by_batch = map_from_arrays(batch_numbers, timestamps).cast(
            "map<bigint, timestamp_ntz>"
        )
        return ts_by_batch[col("batch_no")]

    @property
    def run_date(self) -> Column:
        return self.run_ts.cast("date")

    @property
    def batch_numbers(self) -> DataFrame:
        return self.table(LOAD_BATCHES).select("batch_no")

    @property
    def name_dictionary(self) -> DataFrame:
        return self.table(NAME_DICTIONARY)

    def raw(self, entity: Entity) -> DataFrame:
        """Return all raw rows, including duplicates."""
        return self.table(entity.source_table)

    def checked(self, entity: Entity) -> DataFrame:
        """Return typed rows with a `valid` flag and the raw row in `sent`, including duplicates."""
        return checked(self.raw(entity), entity)

    def valid_with_repeats(self, entity: Entity) -> DataFrame:
        """Return valid, typed rows without deduplicating.

        This avoids a shuffle before aggregations that are unaffected by duplicates.
        """
        return _filter_valid_rows(self.checked(entity).drop("sent"))

    def valid(self, entity: Entity) -> DataFrame:
        """Return valid, typed rows, deduplicated by ID and batch."""
        # Filtering last keeps the optimizer from parsing each value a second time for the filter.
        return _filter_valid_rows(
            deliveries.once(self.checked(entity).drop("sent"), entity.id)
        )

    def valid_in_place(self, entity: Entity) -> DataFrame:
        """Return the same rows as `valid`, using more scans to shuffle only possible duplicates."""
        split_dfs = deliveries.split_duplicate_candidates(
            self.raw(entity), entity.id, "batch_no"
        )
        candidates_df, unique_df = (
            checked(df, entity).drop("sent") for df in split_dfs
        )
        unique_df = unique_df.withColumn("valid", evaluate_once(col("valid")))
        return _filter_valid_rows(
            unique_df.unionByName(deliveries.once(candidates_df, entity.id))
        )

    def latest(self, entity: Entity) -> DataFrame:
        """Return the latest typed row per ID, with its `valid` flag."""
        return deliveries.latest(self.checked(entity).drop("sent"), entity.id)

    def latest_if_valid(self, entity: Entity) -> DataFrame:
        """Return the latest row per ID if it is valid, so an invalid correction retracts a sale."""
        return _filter_valid_rows(self.latest(entity))

    def latest_valid(self, entity: Entity) -> DataFrame:
        """Return the latest valid row per ID, so invalid corrections don't affect master data."""
        return deliveries.latest(self.valid_with_repeats(entity), entity.id)


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    return df.filter("valid").drop("valid")
