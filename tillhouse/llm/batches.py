"""Helpers for processing Arrow batches in bounded-size chunks within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Number of text bytes or list elements processed at once. Task memory usage scales with this
# or with the longest single value, whichever is larger.
CHUNK_SIZE = 1 << 21

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches() -> None:
    """Cap Arrow batches at four chunks, unless the session already configures a limit.

    Every task and its Python worker hold several off-heap copies of a batch (64 MB by default).
    """
    conf = SparkSession.active().conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, 4 * CHUNK_SIZE)


def iter_chunk_slices(
    values: pa.Array, chunk_size: int = CHUNK_SIZE
) -> Iterator[slice]:
    """Split a string or list array into consecutive slices of about `chunk_size` bytes or items."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(values).fill_null(0).to_numpy() + 1)
    starts = np.flatnonzero(np.diff(ends // chunk_size, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def chunked_udf(
    setup: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    chunk_size: int = CHUNK_SIZE,
) -> Callable[..., Column]:
    """Create an Arrow UDF that processes its input in chunks, sized by the first argument.

    `setup` is called once per task and returns the function that maps each chunk to an array.
    """

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        process_chunk = setup()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk_slice in iter_chunk_slices(columns[0], chunk_size):
                yield process_chunk(*(column[chunk_slice] for column in columns))

    use_small_batches()
    # Mark as nondeterministic so the optimizer won't copy the call into every filter on its result.
    return arrow_udf(run, return_type).asNondeterministic()


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(
    values: pa.Array | np.ndarray, sizes: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
