"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import TemporaryFolder

# Writer options for large tables. Unlike Snappy, zstd also compresses hashes and increasing IDs.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


@cache
def _get_application_folder(spark: SparkSession, shared: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, shared)
    folder.remove_at_exit()
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, valid until the enclosing `scratch_scope` or the application exits."""
    folder = _scope.get() or _get_application_folder(spark, _get_shared_folder(spark))
    return folder.path(uuid4().hex)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a per-job scratch folder and delete it on exit, so streams don't accumulate files."""
    folder = TemporaryFolder(spark, _get_shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame,
    *,
    partition_by: str | None = None,
    read_in: SparkSession | None = None,
    dense: bool = False,
) -> DataFrame:
    """Write `rows` to a scratch table and read it back, by default in the same session.

    This truncates the lineage, gives the optimizer the actual size of the result and enables
    column pruning downstream. `dense` compresses the files much further, so Spark underestimates
    their size: use it for large results that are not used as lookup tables.
    """
    spark = read_in or rows.sparkSession
    path = new_scratch_path(spark)
    # Plain encoding is faster to write and keeps the file size close to the broadcast size.
    options = {
        "parquet.enable.dictionary": False,
        **(COMPRESSION_OPTIONS if dense else {}),
    }
    rows.write.options(**options).parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)
