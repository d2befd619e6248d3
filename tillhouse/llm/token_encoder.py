"""Bulk text encoding with the tokenizers library, caching the token ids of each distinct word."""

from __future__ import annotations

import json
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.batches import to_list_array

# The cache is cleared when its words and token ids exceed this size.
MAX_MEMO_BYTES = 48 << 20
WORDS_PER_CALL = 512

# Possible lead bytes of a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


class TokenEncoder:
    """Caching encoder that matches the library's ids for whole texts, without special tokens.

    The library is slow on full texts, which repeat many words. A plain byte-level tokenizer always
    starts a new token at the last space or line feed before a word, so texts are split there and
    each word's ids are cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        # Treat special token strings that appear in a document as ordinary text.
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self.highest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.highest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the list of token ids for each text."""
        if not self._by_word:
            return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))
        if self._words.nbytes + self._word_ids.nbytes > MAX_MEMO_BYTES:
            self._forget()
        data, text_offsets = _get_bytes_and_offsets(texts.cast(pa.string()))
        is_boundary = _find_word_boundaries(data, text_offsets)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )

        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(self._words[num_cached:])]
        )
        ids = self._word_ids.take(dict_encoded.indices[num_cached:])
        token_offsets = ids.offsets.take(np.searchsorted(word_offsets, text_offsets))
        return pa.ListArray.from_arrays(token_offsets, ids.values)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in chunks, then split the ids by word using each token's byte length."""
        data, offsets = _get_bytes_and_offsets(words)
        # Start a new chunk at a text's first word, which could merge with the preceding word.
        is_chunk_start = ~_find_word_boundaries(data, offsets)[offsets]
        is_chunk_start[::WORDS_PER_CALL] = True
        chunks = (
            data[start:end].tobytes().decode()
            for start, end in pairwise(offsets[is_chunk_start])
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, chunks)), np.uint32)
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, "right"
        )
        return to_list_array(ids, np.diff(token_offsets))


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in config.get("added_tokens", ()))
    )


def _get_bytes_and_offsets(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets, including the final end offset."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that directly precede a word in the same string.

    The mask has one entry per byte, plus one for the end offset.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_separator = (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    is_boundary[:-2] = is_separator & ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
    is_boundary[offsets - 1] = False
    return is_boundary
