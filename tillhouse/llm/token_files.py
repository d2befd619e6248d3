"""Store token ids as Arrow stream files of fixed-length sequences that trainers can memory-map.

A folder contains shards and a Parquet `manifest` that lists them in order. Each shard holds
consecutive whole documents, with their token ids packed into rows with this schema:

- `input_ids`, a fixed-size list of 16-bit integers, or 32-bit ones if the ids need them;
- `mask`, a fixed-size list of booleans, false only for the padding of a shard's last row;
- `documents`, the `doc_id` of each document that ends in the row, and its `end` in the shard.

Each task attempt writes its own file, and only committed attempts are recorded in the manifest.
A lost executor can therefore leave an orphaned file, but never a duplicate or partial shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from tillhouse.llm.batches import (
    CHUNK_SIZE,
    iter_chunk_slices,
    to_list_array,
    to_struct_array,
    use_small_batches,
)
from tillhouse.llm.documents import sanitize_text
from tillhouse.llm.token_encoder import TokenEncoder

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
) -> DataFrame:
    """Write the token ids of each `text`, followed by `end_id`, in ascending `doc_id` order.

    Returns the manifest: `shard`, `file`, `n_documents` and `n_tokens`. The folder must not already
    contain one. Each non-empty shuffle partition produces a shard, so an empty table produces none.

    A null or empty text is written as just `end_id`. Null ids sort last, different texts with the
    same id are ordered by hash, and duplicate rows are preserved.
    """
    use_small_batches()
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch[part]
            for batch in batches
            for part in iter_chunk_slices(batch["text"], 4 * CHUNK_SIZE)
        )
        if (first_part := next(parts, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"tokens-{shard_id:06d}-{uuid4().hex[:12]}.arrows"
        packed = _pack_sequences(
            chain([first_part], parts),
            TokenEncoder(tokenizer_json),
            end_id,
            sequence_length,
        )
        totals = _write_stream(f"{folder}/{file_name}", packed)
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard_id, "file": file_name, **totals}]
        )

    # Include the source partition id so that even duplicates of one row can spread across shards.
    sort_keys = [asc_nulls_last("doc_id"), "digest", "origin"]
    keyed_df = docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).withColumns({"digest": xxhash64("text"), "origin": spark_partition_id()})
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    schema = "shard long, file string, n_documents long, n_tokens long"
    sorted_df.mapInArrow(write_shard, schema).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents in a folder's shards as `doc_id`, `start`, `n_tokens` and `token_ids`.

    `start` is the document's global token offset, excluding padding. `token_ids` holds
    little-endian unsigned 32-bit integers, including the end-of-document id.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard_documents(
                    f"{folder}/{shard['file']}", shard["start"]
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards = manifest.select("file", shard_start.alias("start")).repartition(
        max(manifest.count(), 1)
    )
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return shards.mapInArrow(read_shards, schema)


class TokenShard:
    """Zero-copy random access to the sequences of a shard on a local or mounted disk."""

    def __init__(self, path: str):
        self._rows = pa.ipc.open_stream(pa.memory_map(path)).read_all()

    def __len__(self) -> int:
        return len(self._rows)

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and mask as views of the memory-mapped file."""
        return (
            self._rows["input_ids"][number].values.to_numpy(),
            self._rows["mask"][number].values,
        )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, colon, rest = location.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), location
    if scheme == "file":
        return fs.LocalFileSystem(), rest.removeprefix("//")
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def _pack_sequences(
    parts: Iterable[pa.RecordBatch], encoder: TokenEncoder, end_id: int, length: int
) -> Iterator[pa.RecordBatch]:
    """Pack documents into batches of sequences, carrying leftover tokens over to the next part."""
    ids = np.zeros(
        0, np.uint16 if max(encoder.highest_id, end_id) < 1 << 16 else np.uint32
    )
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.zeros(0, np.int64)
    offset = 0
    for part in parts:
        encoded = encoder.encode(part["text"])
        text_ends = encoded.offsets.to_numpy()[1:].astype(np.int64)
        doc_ends = np.append(
            doc_ends, offset + len(ids) + text_ends + np.arange(1, len(part) + 1)
        )
        doc_ids = pa.concat_arrays([doc_ids, part["doc_id"]])
        terminated_ids = np.insert(encoded.values.to_numpy(), text_ends, end_id)
        ids = np.append(ids, terminated_ids.astype(ids.dtype))
        if flush_size := len(ids) - len(ids) % length:
            num_docs = np.searchsorted(doc_ends, offset + flush_size, "right")
            yield _build_sequence_batch(
                ids[:flush_size],
                doc_ids[:num_docs],
                doc_ends[:num_docs],
                offset,
                length,
            )
            ids = ids[flush_size:]
            doc_ids = doc_ids[num_docs:]
            doc_ends = doc_ends[num_docs:]
            offset = offset + flush_size
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, doc_ends, offset, length)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, offset: int, length: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % length)
    padded = np.pad(ids, padding)
    mask = np.pad(np.ones(len(ids), bool), padding)
    docs_per_row = np.bincount(
        (doc_ends - offset - 1) // length, minlength=len(padded) // length
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            "documents": to_list_array(
                to_struct_array(doc_id=doc_ids, end=doc_ends), docs_per_row
            ),
        }
    )


def _write_stream(location: str, batches: Iterator[pa.RecordBatch]) -> dict[str, int]:
    filesystem, path = _resolve_filesystem(location)
    first_batch = next(batches)
    totals = {"n_documents": 0, "n_tokens": 0}
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            totals["n_documents"] += len(batch["documents"].values)
            totals["n_tokens"] += pc.sum(batch["mask"].values).as_py()
    return totals


def _read_shard_documents(location: str, shard_start: int) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(location)
    ids, num_consumed = np.zeros(0, "<u4"), 0
    with filesystem.open_input_stream(path) as source:
        for batch in pa.ipc.open_stream(source):
            unpadded = batch["input_ids"].flatten().filter(batch["mask"].flatten())
            ids = np.concatenate([ids, unpadded.to_numpy()], dtype=ids.dtype)
            doc_ids, doc_ends = batch["documents"].flatten().flatten()
            offsets = np.append(0, doc_ends.to_numpy() - num_consumed)
            buffers = map(
                pa.py_buffer, ((offsets * ids.itemsize).astype(np.int32), ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": shard_start + num_consumed + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": pa.Array.from_buffers(
                        pa.binary(), len(doc_ends), [None, *buffers]
                    ),
                }
            )
            ids, num_consumed = ids[offsets[-1] :], num_consumed + offsets[-1]
