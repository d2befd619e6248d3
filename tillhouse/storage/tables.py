"""A store of Parquet tables with atomic multi-table commits.

Every write goes to a new subfolder, and a small JSON manifest then lists the subfolders that make
up each table. Nothing is overwritten, so a job can read a table while writing its next revision,
readers never see a partial load, and a failed job leaves the last committed revision intact.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.frames import empty_frame, schema_ddl
from tillhouse.operators.joins import lookup, split_join_candidates, union_all
from tillhouse.storage.blocks import BLOCK, BlockPartitioning
from tillhouse.storage.files import Folder
from tillhouse.storage.scratch import COMPRESSION_OPTIONS, new_scratch_path

LAYOUT_VERSION = 2


class TableReader:
    """Read access to the tables listed in a manifest."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict):
        self.spark = spark
        self.folder = folder
        self._manifest = manifest

    @property
    def revision(self) -> int:
        return self._manifest["revision"]

    @property
    def tables(self) -> list[str]:
        return sorted(self._manifest["tables"])

    def recall(self, key: str, default: Any = None) -> Any:
        """Return a metadata value committed with the tables, such as load progress."""
        return self._manifest["notes"].get(key, default)

    def read(self, name: str, ids: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of the table as a plain scan that is unaffected by later commits.

        If given, `ids` is a DataFrame of partition key values. Only matching rows are returned,
        and other partitions are pruned.
        """
        if ids is None:
            return self._scan(name, self._parts(name))
        df = self._scan(name, self._parts(name, ids))
        return lookup(df, ids.distinct(), ids.columns, how="left_semi")

    def pick(self, name: str, ids: DataFrame, *, exact: bool = True) -> DataFrame:
        """Like `read`, but prefilter to avoid shuffling the table when `ids` match few rows.

        With `exact=False`, a few false positives are also returned and no full rows are shuffled.
        """
        df = self._scan(name, self._parts(name, ids))
        key_cols = ids.columns
        matched_keys_df = (
            df.select(key_cols).distinct().join(ids.distinct(), key_cols, "left_semi")
        )
        candidates_df, _ = split_join_candidates(df, matched_keys_df, key_cols)
        return (
            lookup(candidates_df, matched_keys_df, key_cols, how="left_semi")
            if exact
            else candidates_df
        )

    def _parts(self, name: str, keys_df: DataFrame | None = None) -> list[str]:
        table = self._manifest["tables"][name]
        paths = table["parts"]
        if keys_df is None or not (paths and table["blocks"]):
            return paths
        affected_partitions = BlockPartitioning(*table["blocks"]).touched_by(keys_df)
        return [
            path for path in paths if path.rpartition("/")[2] in affected_partitions
        ]

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        schema = self._manifest["tables"][name]["schema"]
        if not paths:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self.folder.path, paths))


class TableStore(TableReader):
    """The tables committed at `location` when opened. Only one job may write at a time."""

    def __init__(self, spark: SparkSession, location: str):
        folder = Folder(spark, location)
        manifest = {"revision": 0, "tables": {}, "notes": {}}
        if latest_manifest_name := folder.last_name("_manifests/*.json"):
            manifest = json.loads(
                folder.read_text(f"_manifests/{latest_manifest_name}")
            )
            if manifest.get("layout") != LAYOUT_VERSION:
                raise ValueError(
                    f"{location} was written by another version; load a new location"
                )
        super().__init__(spark, folder, manifest)

    @classmethod
    def temporary(cls, spark: SparkSession) -> TableStore:
        """Create an empty store in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark))

    def as_of(self, revision: int) -> TableReader:
        """Return the snapshot at `revision`, readable until its `unused_folders` are deleted."""
        manifest_json = self.folder.read_text(f"_manifests/{revision:010d}.json")
        return TableReader(self.spark, self.folder, json.loads(manifest_json))

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for `spark.sql`."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the `with` block exits without an exception."""
        manifest = deepcopy(self._manifest) | {
            "layout": LAYOUT_VERSION,
            "revision": self.revision + 1,
        }
        yield Transaction(self, manifest)
        manifest_path = f"_manifests/{manifest['revision']:010d}.json"
        self.folder.publish_text(manifest_path, json.dumps(manifest, indent=1))
        self._manifest = manifest

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the table with `rows`, commit, and return a scan of the written data."""
        with self.update() as update:
            return update.replace(name, rows)

    def compact(self, name: str) -> None:
        """Compact a table fragmented by many appends into evenly sized files."""
        self.write(name, self.read(name).hint("rebalance"))

    def unused_folders(self) -> list[str]:
        """List subfolders left by superseded revisions and failed runs, for retention cleanup."""
        unused = []
        for name in self.tables:
            referenced, subfolders = set(self._parts(name)), self.folder.names(
                f"{name}/*"
            )
            for folder in sorted(
                {f"{name}/{subfolder}" for subfolder in subfolders} - referenced
            ):
                block_paths = {
                    f"{folder}/{block}"
                    for block in self.folder.names(f"{folder}/{BLOCK}=*")
                }
                unused += (
                    sorted(block_paths - referenced)
                    if block_paths & referenced
                    else [folder]
                )
        return [self.folder.path(folder) for folder in unused]


class Transaction(TableReader):
    """Pending writes that commit together. Reads see them, and multiple threads may write."""

    def __init__(self, store: TableStore, manifest: dict):
        super().__init__(store.spark, store.folder, manifest)
        self.store = store
        self._tables = manifest["tables"]
        self._lock = Lock()

    def remember(self, **notes: Any) -> None:
        """Set JSON-serializable metadata to commit with the tables."""
        self._manifest["notes"].update(notes)

    def create(
        self,
        name: str,
        schema: str,
        partitioning: BlockPartitioning | None = None,
        *,
        keep_existing: bool = False,
    ) -> None:
        """Create an empty table, replacing any existing one unless `keep_existing` is set."""
        if not (keep_existing and name in self._tables):
            self._tables[name] = {"schema": schema, "blocks": partitioning, "parts": []}

    def leave_out(self, names: Iterable[str]) -> None:
        for name in names:
            self._tables.pop(name, None)

    def restore(self, names: Collection[str], snapshot: TableReader) -> None:
        """Restore the named tables from `snapshot`, dropping any that it doesn't contain."""
        self.leave_out(names)
        self._tables |= {
            n: dict(t) for n, t in snapshot._manifest["tables"].items() if n in names
        }

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the table with `rows`, keeping its partitioning, and return a scan of it."""
        self.create(name, schema_ddl(rows), self._tables.get(name, {}).get("blocks"))
        return self._write(name, self._gather(name, rows))

    def append(
        self, name: str, rows: DataFrame, *, gathered: bool = False
    ) -> DataFrame:
        """Append `rows`, conformed to the table schema, and return a scan of the appended data.

        Set `gathered` to skip the shuffle when each partition's rows are already in a few tasks.
        """
        rows = self._as_declared(name, rows)
        return self._write(name, rows if gathered else self._gather(name, rows))

    def upsert(
        self, name: str, rows: DataFrame, key: str, *append_dfs: DataFrame
    ) -> None:
        """Upsert `rows`, replacing all stored rows with the same `key`, and append `append_dfs`.

        Only the partitions of `rows` are read and rewritten, so a row must not change partition.
        `rows` is read several times and should be materialized.
        """
        stale_paths = self._parts(name, rows)
        unchanged_df = self._scan(name, stale_paths).join(rows, key, "left_anti")
        self._write(
            name,
            self._gather(
                name, self._as_declared(name, unchanged_df, rows, *append_dfs)
            ),
            stale_paths,
        )

    def amend(self, name: str, rows: DataFrame, key: str) -> None:
        """Upsert a few `rows` into a large table, copying non-candidate rows without a shuffle."""
        stale_paths = self._parts(name, rows)
        candidates_df, unchanged_df = split_join_candidates(
            self._scan(name, stale_paths), rows, [key]
        )
        merged_df = self._as_declared(
            name, candidates_df.join(rows, key, "left_anti"), rows
        )
        self._write(
            name, unchanged_df.unionByName(self._gather(name, merged_df)), stale_paths
        )

    def _as_declared(self, name: str, *dfs: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(self._tables[name]["schema"])
        return union_all(df.to(schema) for df in dfs)

    def _gather(self, name: str, rows: DataFrame) -> DataFrame:
        partitioning = self._tables[name]["blocks"]
        return BlockPartitioning(*partitioning).gather(rows) if partitioning else rows

    def _write(
        self, name: str, rows: DataFrame, stale_paths: Iterable[str] = ()
    ) -> DataFrame:
        table = self._tables[name]
        folder = f"{name}/{self.revision:06d}-{uuid4().hex[:12]}"
        if table["blocks"]:
            BlockPartitioning(*table["blocks"]).write(rows, self.folder.path(folder))
            paths = [
                f"{folder}/{block}"
                for block in self.folder.names(f"{folder}/{BLOCK}=*")
            ]
        else:
            rows.write.options(**COMPRESSION_OPTIONS).parquet(self.folder.path(folder))
            paths = [folder]
        with self._lock:
            table["parts"] = sorted({*table["parts"], *paths}.difference(stale_paths))
        return self._scan(name, paths)
