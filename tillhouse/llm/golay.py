"""Fuzzy hashing with the binary Golay code, a perfect code with 4,096 codewords of 23 bits.

Every word is within Hamming distance 3 of exactly one codeword, and decodes to it. If two words
differ in at most two bits, some word is within one bit of both. A word and its 23 neighbours decode
to a set of either one or six codewords, so the sets for two such words always intersect.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11
INDEX_BITS = WORD_BITS - CHECK_BITS
NUM_NEARBY_CODEWORDS = 6

# The generator polynomial of the code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (_GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_flip_masks() -> np.ndarray:
    """Build a lookup table from syndrome to the XOR mask of each nearby codeword, nearest first."""
    bits = [1 << bit for bit in range(WORD_BITS)]
    errors = np.array(
        [sum(flipped) for weight in range(4) for flipped in combinations(bits, weight)]
    )
    error_by_syndrome = errors[np.argsort(_syndromes(errors))]
    neighbour_masks = (
        error_by_syndrome[_syndromes(error_by_syndrome[:, None] ^ bits)] ^ bits
    )
    distinct_masks = (
        sorted(set(masks), key=int.bit_count) for masks in neighbour_masks.tolist()
    )
    return np.array(
        [
            (masks * NUM_NEARBY_CODEWORDS)[:NUM_NEARBY_CODEWORDS]
            for masks in distinct_masks
        ]
    )


_FLIP_MASKS = _build_flip_masks()


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of `NUM_NEARBY_CODEWORDS` codewords for each word.

    The first is the codeword that the word decodes to. If all of its neighbours decode to the same
    codeword, that index is repeated in every position.
    """
    return (words[:, None] ^ _FLIP_MASKS[_syndromes(words)]) >> CHECK_BITS
