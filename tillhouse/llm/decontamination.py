"""Detect benchmark contamination in training text by winnowing (Schleimer et al. 2003).

The k-gram with the minimum hash in each window of words is selected as a fingerprint. Two texts
that share a window select the same one, so joining on fingerprints has no false negatives. Each
match is then extended word by word in both directions, which also filters out hash collisions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    inline,
    octet_length,
    struct,
)

from tillhouse.llm.batches import (
    chunked_udf,
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
)
from tillhouse.llm.documents import (
    document_key,
    pack_rows,
    materialize_and_clean_shuffle,
    unpack_rows,
    sanitize_text,
    with_struct_fields,
    join_document_results,
)
from tillhouse.llm.words import HASH_BASE, WordSpans, find_words, mix_bits
from tillhouse.operators.joins import lookup

# Matches a word in ASCII-lowercased text: a run of digits, letters and non-ASCII characters.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_IS_WORD_CHAR = np.array(
    [bool(_WORD.match(chr(code))) for code in range(129)], np.uint8
)

# An anchor is a benchmark fingerprint plus the words of all windows that contain it. Its k-gram
# starts right after `before`, and a match must be at least `window` words long.
_ANCHOR_SCHEMA = "struct<print:long,window:long,before:string,onward:string>"
_ANCHOR_OVERHEAD_BYTES = 32
_OVERLAP_SCHEMA = (
    "struct<n_words:long,n_hit:long,item_ids:array<string>,"
    "spans:array<struct<start:long,end:long>>>"
)


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    gram_words: int = 6,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    Matching ignores ASCII case and punctuation. Adds `n_words`; `n_hit`, the number of words
    covered by a matching window; their `spans` in code points; and `item_ids`, as sorted distinct
    strings.

    Null texts have no words, and items without words match nothing. An item with a null id counts
    toward `n_hit` but is omitted from `item_ids`. Each row, including duplicates, is evaluated on
    its own text.

    If the benchmark index fits in `max_broadcast_bytes`, it is broadcast to avoid shuffling the
    corpus. Otherwise Spark joins on the fingerprints. Both strategies give the same results.
    """
    if not 1 <= gram_words <= window_words:
        raise ValueError("gram_words must be from 1 to window_words")
    anchors_udf = chunked_udf(
        lambda: partial(_build_anchors, window_words, gram_words),
        f"array<{_ANCHOR_SCHEMA}>",
    )
    items = benchmark.select(
        col("item_id").cast("string"), anchors_udf(sanitize_text()).alias("all")
    )
    anchors = materialize_and_clean_shuffle(
        items.select("item_id", inline("all")).distinct()
    )
    anchor_bytes = (
        octet_length(concat_ws("", "item_id", "before", "onward"))
        + _ANCHOR_OVERHEAD_BYTES
    )
    index_bytes, windows = anchors.agg(
        F.sum(anchor_bytes), collect_set("window")
    ).first()

    if (index_bytes or 0) <= max_broadcast_bytes:
        index = anchors.toArrow().sort_by("print").combine_chunks()
        overlap_udf = chunked_udf(
            lambda: partial(_compute_overlap, windows, gram_words, index),
            _OVERLAP_SCHEMA,
        )
        return with_struct_fields(docs, overlap_udf(sanitize_text()))

    def compute_joined_overlap(texts: pa.Array, matched_anchors: pa.Array) -> pa.Array:
        index = pa.Table.from_struct_array(matched_anchors.flatten())
        index = index.group_by(index.column_names, use_threads=False).aggregate([])
        return _compute_overlap(windows, gram_words, index.sort_by("print"), texts)

    overlap_udf = chunked_udf(lambda: compute_joined_overlap, _OVERLAP_SCHEMA)
    matches = materialize_and_clean_shuffle(
        _match_anchors(docs, anchors, windows, gram_words)
    )
    return join_document_results(docs, matches, partial(overlap_udf, sanitize_text()))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `benchmark_overlap` finds no match."""
    return unpack_rows(
        benchmark_overlap(pack_rows(docs), benchmark, **options).filter("n_hit = 0")
    )


def _match_anchors(
    docs: DataFrame, anchors: DataFrame, windows: list[int], gram_words: int
) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        _, words = _words(texts)
        positions, hashes = _fingerprints(words, windows, gram_words)
        sizes = np.bincount(words.text_no[positions], minlength=len(texts))
        return to_list_array(hashes[np.argsort(positions)], sizes)

    fingerprints = chunked_udf(lambda: fingerprint_batch, "array<long>")(
        sanitize_text()
    )
    fingerprinted = docs.select(
        document_key().alias("doc"), fingerprints.alias("prints")
    )
    exploded = fingerprinted.select("doc", explode("prints").alias("print")).distinct()
    matched = lookup(exploded, anchors, "print", how="inner")
    return matched.groupBy("doc").agg(
        collect_list(struct(*anchors.columns)).alias("anchors")
    )


def _words(texts: pa.Array) -> tuple[list[str], WordSpans]:
    lowercased = pc.ascii_lower(texts).to_pylist()
    return lowercased, find_words(lowercased, _IS_WORD_CHAR)


def _winnow(
    words: WordSpans, window: int, gram_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of each window's minimum-hash k-grams, including ties."""
    gram_words = min(gram_words, window)
    n_windows = len(words.hash) - window + 1
    grams_per_window = window - gram_words + 1
    if n_windows <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = np.full(n_windows + grams_per_window - 1, window, np.uint64)
    for i in range(gram_words):
        hashes = hashes * HASH_BASE + words.hash[i : i + len(hashes)]
    hashes = mix_bits(hashes).view(np.int64)

    min_hashes = hashes[:n_windows].copy()
    for i in range(1, grams_per_window):
        np.minimum(min_hashes, hashes[i : i + n_windows], out=min_hashes)
    in_same_text = words.text_no[:n_windows] == words.text_no[window - 1 :]
    selected = np.zeros(len(hashes), bool)
    for i in range(grams_per_window):
        selected[i : i + n_windows] |= in_same_text & (
            hashes[i : i + n_windows] == min_hashes
        )
    return np.flatnonzero(selected), hashes[selected]


def _fingerprints(words: WordSpans, windows: list[int], gram_words: int) -> np.ndarray:
    """Return fingerprints for all benchmark window lengths as two rows: positions and hashes."""
    fingerprints = [_winnow(words, window, gram_words) for window in windows]
    return np.concatenate([np.zeros((2, 0), np.int64), *fingerprints], axis=1)


def _build_anchors(window_words: int, gram_words: int, items: pa.Array) -> pa.Array:
    anchors_per_item = []
    for text in pc.ascii_lower(items).to_pylist():
        tokens, anchors = _WORD.findall(text), []
        if window := min(window_words, len(tokens)):
            lookback = max(window - gram_words, 0)
            fingerprints = _winnow(
                find_words([text], _IS_WORD_CHAR), window, gram_words
            )
            for pos, fingerprint in zip(*fingerprints, strict=True):
                before = tokens[max(pos - lookback, 0) : pos]
                onward = tokens[pos : pos + window]
                anchors.append(
                    (fingerprint, window, " ".join(before), " ".join(onward))
                )
        anchors_per_item.append(anchors)
    int64, string = pa.int64(), pa.string()
    anchor_type = pa.struct(
        {"print": int64, "window": int64, "before": string, "onward": string}
    )
    return pa.array(anchors_per_item, pa.list_(anchor_type))


def _matches(
    index: pa.Table, positions: np.ndarray, hashes: np.ndarray
) -> Iterator[tuple]:
    """Join fingerprints to the sorted index; yield window length, context, item ids, positions."""
    index_hashes = index["print"].to_numpy()
    if not len(index_hashes):
        return
    first_rows = np.searchsorted(index_hashes, hashes)
    is_match = index_hashes.take(first_rows, mode="clip") == hashes
    positions_by_row = defaultdict(list)
    for row, pos in zip(
        first_rows[is_match].tolist(), positions[is_match].tolist(), strict=True
    ):
        positions_by_row[row].append(pos)
    for row, match_positions in positions_by_row.items():
        ids_by_context = defaultdict(set)
        for anchor in index[
            row : np.searchsorted(index_hashes, index_hashes[row], "right")
        ].to_pylist():
            ids_by_context[anchor["window"], anchor["before"], anchor["onward"]].add(
                anchor["item_id"]
            )
        for (window, before, onward), ids in ids_by_context.items():
            yield window, _WORD.findall(before), _WORD.findall(
                onward
            ), ids, match_positions


def _compute_overlap(
    windows: list[int], gram_words: int, index: pa.Table, texts: pa.Array
) -> pa.Array:
    lowercased, words = _words(texts)
    n_words = np.bincount(words.text_no, minlength=len(texts))
    word_offsets = sizes_to_offsets(n_words)
    is_hit = np.zeros(len(words.hash), bool)
    item_ids: list[set] = [set() for _ in lowercased]
    token_cache: dict[int, list[str]] = {}

    fingerprints = _fingerprints(words, windows, gram_words)
    for window, before, onward, ids, positions in _matches(index, *fingerprints):
        for batch_pos in positions:
            text_no = words.text_no[batch_pos]
            if text_no not in token_cache:
                token_cache[text_no] = _WORD.findall(lowercased[text_no])
            tokens = token_cache[text_no]
            pos = batch_pos - word_offsets[text_no]
            n_left = len(
                commonprefix(
                    [tokens[max(pos - len(before), 0) : pos][::-1], before[::-1]]
                )
            )
            n_right = len(commonprefix([tokens[pos : pos + len(onward)], onward]))
            if n_left + n_right >= window:
                is_hit[batch_pos - n_left : batch_pos + n_right] = True
                item_ids[text_no] |= ids

    continues_span = np.zeros(len(is_hit) + 1, bool)
    continues_span[1:-1] = is_hit[1:] & is_hit[:-1] & (np.diff(words.text_no) == 0)
    is_span_start = is_hit & ~continues_span[:-1]
    is_span_end = is_hit & ~continues_span[1:]
    spans = to_struct_array(
        start=words.start[is_span_start], end=words.end[is_span_end]
    )
    return to_struct_array(
        n_words=n_words,
        n_hit=np.bincount(words.text_no[is_hit], minlength=len(texts)),
        item_ids=pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        spans=to_list_array(
            spans, np.bincount(words.text_no[is_span_start], minlength=len(texts))
        ),
    )
