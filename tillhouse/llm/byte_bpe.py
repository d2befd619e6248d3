"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, length, sha2

from tillhouse.llm.batches import chunked_udf, to_struct_array
from tillhouse.llm.documents import sanitize_text, with_struct_fields

# GPT-2's pre-tokenization pattern. BPE merges only apply within a single match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN never matches or looks ahead across a boundary from non-whitespace to whitespace.
_SAFE_SPLIT_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\r\n])")

PART_CHARS = 1 << 15
ID_TYPE = np.dtype("<u4")

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read a rank file with one base64-encoded token and its ID per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_documents(
    docs: DataFrame, ranks: Ranks, *, part_chars: int = PART_CHARS
) -> DataFrame:
    """Tokenize `text`, adding `n_tokens` and `token_ids` (packed little-endian uint32 values).

    No special tokens are used. Null and empty texts produce no tokens, and each row is encoded
    independently. Long texts are encoded in parts of about `part_chars` characters, split only at
    boundaries that cannot change the token IDs.
    """
    encode = chunked_udf(
        lambda: _make_encoder(_build_encoding(ranks), ranks, part_chars), "binary"
    )
    return _with_token_count(docs.withColumn("token_ids", encode(sanitize_text())))


def decode_documents(encoded_docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, preserving nulls.

    The output is binary because a token sequence may start or end inside a multi-byte character.
    """
    decode = chunked_udf(lambda: partial(_decode, _build_encoding(ranks)), "binary")
    return encoded_docs.withColumn("decoded", decode("token_ids"))


def round_trip(
    docs: DataFrame, ranks: Ranks, *, part_chars: int = PART_CHARS
) -> DataFrame:
    """Fuse `encode_documents` and `decode_documents` to use one Python worker per task, not two."""

    def setup() -> Callable[[pa.Array], pa.Array]:
        encoding = _build_encoding(ranks)
        encode = _make_encoder(encoding, ranks, part_chars)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return to_struct_array(token_ids=ids, decoded=_decode(encoding, ids))

        return encode_and_decode

    round_trip_udf = chunked_udf(setup, "struct<token_ids:binary,decoded:binary>")
    return _with_token_count(with_struct_fields(docs, round_trip_udf(sanitize_text())))


def digest_columns() -> list[Column]:
    """Return the `ids_sha256` and `decoded_sha256` checksums for comparing results across runs."""
    ids_hash = sha2("token_ids", 256)
    decoded_hash = sha2("decoded", 256)
    return [ids_hash.alias("ids_sha256"), decoded_hash.alias("decoded_sha256")]


def _with_token_count(encoded_docs: DataFrame) -> DataFrame:
    return encoded_docs.withColumn(
        "n_tokens", floor(length("token_ids") / ID_TYPE.itemsize)
    )


def _build_encoding(ranks: Ranks, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _parts(text: str, part_chars: int) -> Iterator[str]:
    start = 0
    while boundary := _SAFE_SPLIT_BOUNDARY.search(text, start + part_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _make_encoder(
    encoding: tiktoken.Encoding, ranks: Ranks, part_chars: int
) -> Callable[[pa.Array], pa.Array]:
    get_no_split_encoding = cache(partial(_build_encoding, ranks, r"(?s).+"))

    def encode_part(part: str) -> Iterator[list[int]]:
        if len(part) <= 2 * part_chars:
            yield encoding.encode_ordinary(part)
            return
        # A long span with no safe split boundary can overflow the stack in tiktoken's regex engine.
        for match in regex.finditer(SPLIT_PATTERN, part):
            yield get_no_split_encoding().encode_ordinary(match.group())

    def encode_and_pack(text: str) -> bytes:
        id_lists = (
            ids for part in _parts(text, part_chars) for ids in encode_part(part)
        )
        return b"".join(np.array(ids, ID_TYPE).tobytes() for ids in id_lists)

    return lambda texts: pa.array(map(encode_and_pack, texts.to_pylist()), pa.binary())


def _decode(encoding: tiktoken.Encoding, packed: pa.Array) -> pa.Array:
    def decode_ids(ids: bytes | None) -> bytes | None:
        return ids and encoding.decode_bytes(np.frombuffer(ids, ID_TYPE).tolist())

    return pa.array(map(decode_ids, packed.to_pylist()), pa.binary())
