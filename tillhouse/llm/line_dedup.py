"""Corpus-wide deduplication of exact and near-duplicate lines.

Near duplicates are found with a segment-partition join (Li et al. 2011, Pass-Join). Each line is
split into `max_edits + 1` segments, so a near duplicate must contain one of them unchanged at a
nearby offset. Lines are indexed by segment and probe the index with the substrings at those
offsets. Candidate generation shuffles only hashes; text is fetched and compared only for matches.

Lines generated from the same template share its segments, which produces oversized buckets. These
lines are split into finer segments and indexed by the rarest ones, so they are compared only with
lines that also share the variable part of the template.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm import buckets
from tillhouse.llm.batches import chunked_udf
from tillhouse.llm.documents import (
    document_key,
    materialize_and_clean_shuffle,
    sanitize_text,
    join_document_results,
)
from tillhouse.llm.edit_distance import within_edit_distance
from tillhouse.llm.words import to_code_points
from tillhouse.operators.joins import lookup

# Segment widths are rounded down to this many significant bits so similar lengths share an index.
WIDTH_BITS = 4
# Segment count multiplier for lines in oversized buckets.
FINE_SEGMENT_FACTOR = 4
HISTOGRAM_BINS = 64
LINES_PER_CHUNK = 8192

_TRIM_CHARS = " \t\r"


def dedup_lines(
    docs: DataFrame,
    *,
    max_edits: int = 3,
    min_near_chars: int = 32,
    slice_rows: int = buckets.SLICE_ROWS,
) -> DataFrame:
    """Remove from `text` every line that has an exact or near duplicate earlier in the corpus.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Two
    lines are near duplicates if both have at least `min_near_chars` code points and their edit
    distance is at most `max_edits`. Lines are ordered by `doc_id`, then line number, and an earlier
    line counts even if it is itself removed. Adds `n_lines` (the original count) and `n_removed`.

    Blank lines are always kept. Null or empty text is unchanged and has zero lines; text with all
    its lines removed becomes empty. Null ids sort first, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    """
    if not 0 <= max_edits < min_near_chars:
        raise ValueError("max_edits must be at least 0 and less than min_near_chars")
    distinct_lines = materialize_and_clean_shuffle(
        _first_occurrences(docs, max_edits, min_near_chars)
    )
    candidates = materialize_and_clean_shuffle(
        _find_candidates(distinct_lines, max_edits, slice_rows)
    )
    slices = materialize_and_clean_shuffle(_slices_with_text(docs, candidates))
    near_duplicates = _find_near_duplicates(slices, max_edits, slice_rows)
    retained = distinct_lines.select("place").join(
        near_duplicates, "place", "left_anti"
    )
    line_numbers = retained.groupBy("place.doc").agg(
        collect_list("place.line_no").alias("numbers")
    )
    keep_lines_udf = chunked_udf(
        lambda: _keep_lines, "struct<text:string,n_lines:long,n_removed:long>"
    )
    text = when(col("text").isNotNull(), sanitize_text())
    return join_document_results(
        docs, materialize_and_clean_shuffle(line_numbers), partial(keep_lines_udf, text)
    )


def _normalize_line(line: Column | str) -> Column:
    return btrim(line, lit(_TRIM_CHARS))


def _first_occurrences(
    docs: DataFrame, max_edits: int, min_near_chars: int
) -> DataFrame:
    """Return each distinct line's id (`number`), first position (`place`) and probe `keys`.

    The line's own segment keys come first in `keys`. The ids are nondeterministic, so the result
    must be materialized before they are used.
    """
    exploded_lines = posexplode(split(sanitize_text(), "\n")).alias("line_no", "line")
    length = col("length")
    lines = (
        docs.select(document_key().alias("doc"), "text")
        .select("doc", exploded_lines)
        .select(
            struct("doc", "line_no").alias("place"),
            _normalize_line("line").alias("line"),
        )
        .filter(col("line") != "")
        .withColumn("length", F.length("line"))
        .withColumn("width", _segment_width(length, max_edits + 1))
        .withColumn("narrower", _segment_width(length - max_edits, max_edits + 1))
    )
    # A line probes only for lines of equal or shorter length, which use one of these two widths.
    own_keys, narrower_keys = (
        _probe_keys(col(width), max_edits) for width in ("width", "narrower")
    )
    keys = when(col("width") == col("narrower"), own_keys).otherwise(
        concat(own_keys, narrower_keys)
    )
    keys = when(length >= min_near_chars, array_distinct(keys))
    return (
        lines.select(unhex(md5("line")).alias("digest"), "place", keys.alias("keys"))
        .groupBy("digest")
        .agg(F.min("place").alias("place"), first("keys").alias("keys"))
        .select(monotonically_increasing_id().alias("number"), "place", "keys")
    )


def _segment_width(length: Column, n_segments: int) -> Column:
    base_width = greatest(floor(length / n_segments), lit(1))
    step = F.pow(2, greatest(F.length(F.bin(base_width)) - WIDTH_BITS, lit(0))).cast(
        "long"
    )
    return (base_width - base_width % step).cast("int")


def _probe_keys(width: Column, max_edits: int) -> Column:
    """Hash the substrings of `line` that could match a near duplicate's segments of this width.

    At least one unchanged segment has no more edits than segments on each side of it. Segments are
    therefore aligned to the nearer end of the line, and shift by at most their index from that end.
    Any remainder in the middle does not need to be indexed.
    """
    max_shifts = [min(segment, max_edits - segment) for segment in range(max_edits + 1)]
    probes = [
        (i, shift)
        for i, limit in enumerate(max_shifts)
        for shift in range(-limit, limit + 1)
    ]

    def hash_segment(segment: int, shift: int) -> Column:
        right_aligned_start = col("length") - (max_edits + 1 - segment) * width
        start = (
            segment * width if segment == max_shifts[segment] else right_aligned_start
        )
        return xxhash64(
            width, lit(segment), F.substring("line", start + shift + 1, width)
        )

    return array(
        *(
            hash_segment(*probe)
            for probe in sorted(probes, key=lambda probe: probe[1] != 0)
        )
    )


def _find_candidates(
    distinct_lines: DataFrame, max_edits: int, slice_rows: int
) -> DataFrame:
    """Bucket lines by key, keeping keys where one line's segment matches another line's probe."""
    entries = distinct_lines.select("number", posexplode("keys").alias("probe", "key"))
    bucket_sizes = (
        entries.groupBy("key")
        .agg(count("*").alias("count"), F.min("probe").alias("probe"))
        .filter((col("count") > 1) & (col("probe") <= max_edits))
    )
    assignments = buckets.assign_slices(
        entries.drop("probe"),
        materialize_and_clean_shuffle(bucket_sizes),
        "number",
        slice_rows,
    )
    return assignments.join(distinct_lines.select("number", "place"), "number").drop(
        "number"
    )


def _slices_with_text(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    candidates_by_doc = candidates.groupBy(col("place.doc").alias("doc")).agg(
        collect_list(struct("key", "slice", "slices", "place")).alias("entries")
    )
    doc_lines = docs.select(
        document_key().alias("doc"), split(sanitize_text(), "\n").alias("lines")
    )

    def with_line(entry: Column) -> Column:
        return entry.withField(
            "line", _normalize_line(get("lines", entry.place.line_no))
        )

    matched_docs = lookup(doc_lines, candidates_by_doc, "doc", how="inner")
    assignments = matched_docs.select(inline(transform("entries", with_line)))
    return buckets.gather(assignments, struct("place", "line"))


def _find_near_duplicates(
    slices: DataFrame, max_edits: int, slice_rows: int
) -> DataFrame:
    """Return the `place` of each line with an earlier near duplicate in any of its buckets.

    A single match is enough, so lines are first compared within their own slice. This resolves most
    of a large near-duplicate cluster; only unmatched lines are then compared across slices.
    """
    flag_udf = chunked_udf(
        lambda: partial(_flag_near_duplicates, max_edits),
        "array<boolean>",
        LINES_PER_CHUNK,
    )

    def find_duplicates(groups: DataFrame, members: Column) -> DataFrame:
        flagged = groups.select(members.alias("members")).select(
            col("members.place").alias("places"),
            flag_udf("members.line", "members.seeks").alias("near"),
        )
        duplicate_positions = F.filter("places", lambda _, i: get("near", i))
        return flagged.select(explode(duplicate_positions).alias("place"))

    def with_query_flag(members_col: str, seeks: bool) -> Column:
        return transform(
            members_col, lambda member: member.withField("seeks", lit(seeks))
        )

    slice_duplicates = materialize_and_clean_shuffle(
        find_duplicates(slices, with_query_flag("members", True)).distinct()
    )
    oversized_bucket_lines = slices.filter("slices > 1").select(inline("members"))
    if oversized_bucket_lines.isEmpty():
        return slice_duplicates
    extra_columns = {
        "number": monotonically_increasing_id(),
        "length": F.length("line"),
    }
    lines = materialize_and_clean_shuffle(
        oversized_bucket_lines.distinct().withColumns(extra_columns)
    )
    index = materialize_and_clean_shuffle(
        _index_rarest_segments(
            lines.join(slice_duplicates, "place", "left_anti"), lines, max_edits
        )
    )
    merged_members = sort_array(
        concat(with_query_flag("visitors", True), with_query_flag("hosts", False))
    )
    return slice_duplicates.union(
        find_duplicates(
            _build_comparison_slices(index, lines, max_edits, slice_rows),
            merged_members,
        )
    )


def _fine_segment_keys(lines: DataFrame, max_edits: int, max_shift: int) -> DataFrame:
    """Return, per line `number`, each fine segment `key` that can match within `max_shift` edits."""

    def hash_segments(width: Column) -> Column:
        def hash_shifted_substrings(segment: Column) -> Column:
            starts = (
                segment * width + shift + 1
                for shift in range(-max_shift, max_shift + 1)
            )
            substrings = (F.substring("line", start, width) for start in starts)
            return array(
                *(xxhash64(width, segment, substring) for substring in substrings)
            )

        last_segment = ((col("length") + max_shift) / width).cast("int") - 1
        return flatten(
            transform(sequence(lit(0), last_segment), hash_shifted_substrings)
        )

    lengths = (col("length") - max_shift, col("length") + max_shift)
    widths = array(
        *(
            _segment_width(length, FINE_SEGMENT_FACTOR * (max_edits + 1))
            for length in lengths
        )
    )
    all_keys = array_distinct(flatten(transform(array_distinct(widths), hash_segments)))
    return lines.select("number", explode(all_keys).alias("key"))


def _index_rarest_segments(
    query_lines: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Index `query_lines` by their fine segments that are least frequent in `lines`.

    Any `max_edits + 1` segments are sufficient, since an edit changes only one segment.
    """
    key_counts = materialize_and_clean_shuffle(
        _fine_segment_keys(lines, max_edits, 0)
        .groupBy("key")
        .count()
        .filter("count > 1")
    )
    rarest = F.slice(sort_array(collect_list(struct("count", "key"))), 1, max_edits + 1)
    return (
        lookup(_fine_segment_keys(query_lines, max_edits, 0), key_counts, "key")
        .groupBy("number")
        .agg(rarest.alias("rarest"))
        .select("number", explode("rarest.key").alias("key"))
    )


def _build_comparison_slices(
    index: DataFrame, lines: DataFrame, max_edits: int, slice_rows: int
) -> DataFrame:
    """Pair slices of indexed lines (`visitors`) with slices of lines that probe them (`hosts`)."""
    query_counts = materialize_and_clean_shuffle(
        index.groupBy("key").agg(count("*").alias("seekers"))
    )
    hits = materialize_and_clean_shuffle(
        lookup(
            _fine_segment_keys(lines, max_edits, max_edits),
            query_counts,
            "key",
            how="inner",
        )
    )
    # Every indexed line also probes its own keys, so a count of 1 is only a self-match.
    bucket_sizes = materialize_and_clean_shuffle(
        hits.groupBy("key", "seekers").count().filter("count > 1")
    )

    def build_slices(entries: DataFrame, size_col: str) -> DataFrame:
        counts = bucket_sizes.select("key", col(size_col).alias("count"))
        assignments = buckets.assign_slices(entries, counts, "number", slice_rows)
        return buckets.gather(
            assignments.join(lines, "number"), struct("place", "line")
        )

    return buckets.meet(
        build_slices(index, "seekers"),
        materialize_and_clean_shuffle(build_slices(hits, "count")),
        lit(0),
    )


def _flag_near_duplicates(
    max_edits: int, groups: pa.Array, seeks: pa.Array
) -> pa.Array:
    """Flag query lines (`seeks`) with an earlier near duplicate in their corpus-ordered group."""
    results = []
    for lines, is_query in zip(groups.to_pylist(), seeks.to_pylist(), strict=True):
        histograms = np.array([_char_histogram(line) for line in lines], np.int32)
        is_duplicate = [False] * len(lines)
        for i in np.flatnonzero(is_query[1:]) + 1:
            # An edit changes at most two character counts by one, which prunes most candidates.
            l1_distances = np.abs(histograms[:i] - histograms[i]).sum(axis=1)
            line, candidate_indices = lines[i], np.flatnonzero(
                l1_distances <= 2 * max_edits
            )
            is_duplicate[i] = any(
                lines[j] != line and within_edit_distance(line, lines[j], max_edits)
                for j in candidate_indices
            )
        results.append(is_duplicate)
    return pa.array(results, pa.list_(pa.bool_()))


def _char_histogram(line: str) -> np.ndarray:
    return np.bincount(to_code_points(line) % HISTOGRAM_BINS, minlength=HISTOGRAM_BINS)


def _keep_lines(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    results = []
    for text, keep_indices in zip(texts.to_pylist(), numbers.to_pylist(), strict=True):
        lines, keep_indices = text.split("\n") if text else [], set(keep_indices or ())
        retained = [
            line
            for i, line in enumerate(lines)
            if i in keep_indices or not line.strip(_TRIM_CHARS)
        ]
        results.append(
            (text and "\n".join(retained), len(lines), len(lines) - len(retained))
        )
    fields = {"text": pa.string(), "n_lines": pa.int64(), "n_removed": pa.int64()}
    return pa.array(results, pa.struct(fields))
