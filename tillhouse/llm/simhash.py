"""Near-duplicate detection using SimHash (Charikar 2002) and Golay-code fuzzy hashing.

Texts are scanned once. Later stages work on distinct 64-bit fingerprints, so exact duplicates add
no comparisons. Fingerprints that share a locality-sensitive hashing (LSH) key are compared, and
only enough edges to connect them are kept, rather than all pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, product, repeat
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    shiftleft,
    struct,
)

from tillhouse.llm import buckets, golay
from tillhouse.llm.batches import chunked_udf, to_list_array
from tillhouse.llm.documents import (
    document_key,
    materialize_and_clean_shuffle,
    temp_column_name,
    sanitize_text,
)
from tillhouse.operators.graph import find_connected_components
from tillhouse.operators.joins import lookup

HASH_SEED = 42
NUM_SEGMENTS = 3
# At a Hamming distance of up to five, two of the three segments differ by at most two bits each.
MAX_DISTANCE = 5
FINGERPRINTS_PER_TASK = 1 << 18


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    slice_rows: int = buckets.SLICE_ROWS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the minimum id in the connected component.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. The output
    has one row per input row, including duplicates. Null texts and texts without words have
    fingerprint zero and are matched as usual. Rows with a null id still connect other rows; a group
    of only such rows has a null `component_id`. Sharing an id does not by itself connect two rows.
    """
    grouped = _assign_fingerprint_groups(docs, shingle_words, max_distance, slice_rows)
    min_ids = grouped.groupBy("group_id").agg(F.min("doc.id").alias("component_id"))
    # Use a sort-merge join: there are nearly as many groups as documents, too many to broadcast.
    joined = lookup(
        grouped.withColumn("doc_id", col("doc.id")), min_ids.hint("merge"), "group_id"
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    slice_rows: int = buckets.SLICE_ROWS,
) -> DataFrame:
    """Keep exactly one row, with the minimum id, per group from `find_near_duplicate_groups`."""
    grouped = _assign_fingerprint_groups(docs, shingle_words, max_distance, slice_rows)
    key_col = temp_column_name()
    canonical_doc = min_by("doc", struct(isnull("doc.id"), "doc"))
    canonical_keys = grouped.groupBy("group_id").agg(canonical_doc.alias(key_col))
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(
        canonical_keys.select(key_col), key_col, "left_semi"
    ).drop(key_col)


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of `text` as a signed long: the bits set in over half the shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle is `shingle_words` words
    joined by spaces (all words if there are fewer), hashed with XXH64. Duplicate shingles count.
    """
    simhash_udf = chunked_udf(
        lambda: partial(_compute_fingerprints, shingle_words), "long"
    )
    return simhash_udf(sanitize_text().cast("binary"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row_bits, text in zip(majority_bits, texts.to_pylist(), strict=True):
        words = text.lower().split()
        shifted_words = (
            islice(words, i, None) for i in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        row_bits[:] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view(np.int64))


def compute_lsh_keys(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a row of LSH keys per fingerprint, such that any two within `max_distance` share one.

    A key combines one segment's index with nearby codewords of the other two. At a Hamming distance
    of at most two, one segment matches exactly, so its bits are included in the key. A single bit
    flip also reaches the midpoint, so at most one of the two codewords needs to be non-nearest.
    """
    unsigned = fingerprints.view(np.uint64)
    mask = (1 << golay.WORD_BITS) - 1
    segments = [
        (unsigned >> n * golay.WORD_BITS & mask).astype(np.int64)
        for n in range(NUM_SEGMENTS)
    ]
    indices = [golay.nearby_indices(segment) for segment in segments]
    has_exact_segment = max_distance < NUM_SEGMENTS
    keys = []
    for segment_idx, segment in enumerate(segments):
        left = indices[segment_idx - 1]
        right = indices[segment_idx - 2]
        prefix = (
            segment_idx << golay.WORD_BITS | segment * has_exact_segment
        ) << 2 * golay.INDEX_BITS
        for i, j in product(range(golay.NUM_NEARBY_CODEWORDS), repeat=2):
            if not (has_exact_segment and i and j):
                keys.append(prefix | left[:, i] << golay.INDEX_BITS | right[:, j])
    return np.stack(keys, axis=1)


def _assign_fingerprint_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, slice_rows: int
) -> DataFrame:
    """Return each row's `doc` key, `fingerprint` and `group_id` (the group's lowest fingerprint)."""
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingles need a word, and max_distance must be 0 to {MAX_DISTANCE}"
        )
    hashed = materialize_and_clean_shuffle(
        docs.select(
            document_key().alias("doc"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    # Repartition explicitly: Spark would size tasks for the fingerprints, not their exploded keys.
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(ceil(hashed.count() / FINGERPRINTS_PER_TASK), parallelism)
    distinct_fingerprints = (
        hashed.select("fingerprint").distinct().repartition(num_partitions)
    )
    edges = build_fingerprint_edges(distinct_fingerprints, max_distance, slice_rows)
    components = find_connected_components(edges).withColumnRenamed(
        "node", "fingerprint"
    )
    joined = lookup(hashed, components, "fingerprint")
    return materialize_and_clean_shuffle(
        joined.withColumn("group_id", coalesce("group_id", "fingerprint"))
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, slice_rows: int
) -> DataFrame:
    """Build edges (`a`, `b`) between distinct `fingerprint` values.

    The edges give the same connected components as all pairs within `max_distance` would.
    """

    @arrow_udf("array<long>")
    def lsh_keys_udf(values: pa.Array) -> pa.Array:
        keys = compute_lsh_keys(values.to_numpy(), max_distance)
        return to_list_array(keys.ravel(), np.full(len(keys), keys.shape[1]))

    keys = explode(array_distinct(lsh_keys_udf("fingerprint")))
    entries = fingerprints.select("fingerprint", keys.alias("key"))
    bucket_sizes = entries.groupBy("key").count().filter("count > 1")
    sliced_entries = buckets.assign_slices(
        entries, bucket_sizes, "fingerprint", slice_rows
    )
    slices = materialize_and_clean_shuffle(
        buckets.gather(sliced_entries, col("fingerprint"))
    )
    edges_udf = chunked_udf(
        lambda: partial(_link_local_components, max_distance),
        "array<struct<a:long,b:long>>",
    )

    def build_local_edges(groups: DataFrame, members: Column) -> DataFrame:
        return groups.select(edges_udf(members).alias("links")).select(inline("links"))

    skewed_slices = slices.filter("slices > 1")
    if max_distance <= 2:
        cross_slice_edges = _build_midpoint_edges(skewed_slices, max_distance)
    else:
        slice_pairs = buckets.meet(skewed_slices, skewed_slices, col("slice") + 1)
        cross_slice_edges = build_local_edges(slice_pairs, concat("visitors", "hosts"))
    return build_local_edges(slices, col("members")).union(cross_slice_edges)


def _build_midpoint_edges(skewed_slices: DataFrame, max_distance: int) -> DataFrame:
    """Build edges for multi-slice buckets without comparing slices pairwise.

    Two fingerprints within two bits share a midpoint at most one bit from each. Regardless of
    bucket skew, each fingerprint has 65 midpoints and each midpoint has at most 65 fingerprints.
    """
    flip_masks = array(
        lit(0), *(shiftleft(lit(1).cast("long"), bit) for bit in range(64))
    )
    nearest = min_by("b", struct(col("flip") != 0, "b"))
    return (
        skewed_slices.select(explode("members").alias("b"))
        .distinct()
        .withColumn("flip", explode(flip_masks))
        .groupBy(expr("b ^ flip"))
        .agg(nearest.alias("a"), collect_list("b").alias("around"))
        .select("a", explode("around").alias("b"))
        .filter(expr("bit_count(a ^ b)").between(1, max_distance))
    )


def _link_local_components(max_distance: int, groups: pa.Array) -> pa.Array:
    """Link each fingerprint to its component's minimum, by breadth-first search within each list."""
    edges_by_group = []
    for members in groups:
        unvisited = np.sort(members.values.to_numpy())
        edges = []
        while len(unvisited) > 1:
            root = int(unvisited[0])
            frontier = unvisited[:1]
            unvisited = unvisited[1:]
            while len(frontier) and len(unvisited):
                distances = np.bitwise_count(
                    (frontier[:, None] ^ unvisited).view(np.uint64)
                )
                is_neighbour = (distances <= max_distance).any(axis=0)
                frontier = unvisited[is_neighbour]
                unvisited = unvisited[~is_neighbour]
                edges += zip(repeat(root), frontier.tolist())
        edges_by_group.append(edges)
    return pa.array(
        edges_by_group, pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()}))
    )
