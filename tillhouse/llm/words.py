"""Vectorized word segmentation and hashing for batches of texts, with no per-word Python loop."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import sizes_to_offsets

# SplitMix64 constants. The base is odd, so it is invertible modulo 2**64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))


class WordSpans(NamedTuple):
    """Parallel arrays with one entry per word, in text order. Offsets are in code points."""

    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    hash: np.ndarray


def all_characters() -> np.ndarray:
    """Return every code point as a string, for building the lookup tables used by `find_words`."""
    return np.arange(0x110000, dtype=np.uint32).view("U1")


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so each bit depends on all input bits."""
    for shift, factor in _MIX_STEPS:
        values = (values ^ (values >> shift)) * np.uint64(factor)
    return values ^ (values >> 31)


def find_words(texts: list[str], class_lookup: np.ndarray) -> WordSpans:
    """Split texts into words: maximal runs of characters with the same non-zero class.

    `class_lookup` maps code points to character classes, and out-of-range code points use its last
    entry. A newline must have class 0. A word's hash depends only on its characters.
    """
    code_points = to_code_points("\n".join([*texts, ""]))
    classes = class_lookup.take(code_points, mode="clip")
    boundaries = np.flatnonzero(np.diff(classes, prepend=classes.dtype.type(0)))
    word_start_idx = np.flatnonzero(classes[boundaries])
    start = boundaries[word_start_idx]
    end = boundaries[word_start_idx + 1]

    text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(start, text_offsets))
    )
    offset = text_offsets[text_idx]
    return WordSpans(
        text_idx,
        start - offset,
        end - offset,
        classes[start],
        _hash_spans(code_points, start, end),
    )


def _hash_spans(
    code_points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Compute the polynomial hash of each span from prefix sums."""

    def compute_powers(base: np.uint64) -> np.ndarray:
        return np.cumprod(np.broadcast_to(base, len(code_points) + 1))

    inverse_powers = compute_powers(_INVERSE_BASE)[start]
    prefix_sums = compute_powers(HASH_BASE)
    prefix_sums[1:] *= code_points
    np.cumsum(prefix_sums, out=prefix_sums)
    return mix_bits((prefix_sums[end] - prefix_sums[start]) * inverse_powers)
