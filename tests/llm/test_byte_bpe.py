import struct
from random import Random

import pytest
import tiktoken

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support.results import rows
from tillhouse.frames import literal_frame
from tillhouse.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_documents,
    encode_documents,
    read_ranks,
)
from tillhouse.llm.queries import RANK_FILE, tokenizer_path


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return read_ranks(tokenizer_path(RANK_FILE, tokenizer_dir))


def encode_unchunked(ranks, texts) -> list[bytes]:
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    ids_per_text = (encoding.encode_ordinary(text or "") for text in texts)
    return [struct.pack(f"<{len(ids)}I", *ids) for ids in ids_per_text]


@pytest.mark.parametrize("part_chars", [1, 7, 1 << 15])
def test_chunking_does_not_change_token_ids(spark, ranks, part_chars):
    rng = Random(0)
    fragments = [
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        " ",
        "\x1c",
        "'s",
        "'",
        "a",
        "Word",
        "12",
        "é",
        ".",
    ]
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(rng.choices(fragments, k=40)) for _ in range(300)
    ]
    texts.append(prose(rng, 20_000))
    docs = with_conflicting_columns(make_documents(spark, texts))
    decoded_df = decode_documents(
        encode_documents(docs, ranks, part_chars=part_chars), ranks
    )
    assert rows(decoded_df, "doc_id", "token_ids", "n_tokens", "decoded") == [
        (doc_id, ids, len(ids) // 4, (texts[doc_id] or "").encode())
        for doc_id, ids in enumerate(encode_unchunked(ranks, texts))
    ]


def test_very_long_character_runs_round_trip(spark, ranks):
    docs = make_documents(spark, [" " * 1_500_000 + "x", "ab" * 300_000])
    decoded_df = decode_documents(encode_documents(docs, ranks), ranks)
    assert rows(decoded_df.selectExpr("decoded = cast(text AS binary)")) == [
        (True,),
        (True,),
    ]


def test_decoding_returns_raw_bytes(spark, ranks):
    partial_utf8_token = struct.pack("<I", ranks[b"\xc3"])
    encoded_df = literal_frame(
        spark, [(None,), (partial_utf8_token,)], "token_ids binary"
    )
    assert rows(decode_documents(encoded_df, ranks), "decoded") == [(None,), (b"\xc3",)]


def test_handles_empty_input(spark, ranks):
    assert (
        rows(
            decode_documents(encode_documents(make_documents(spark, []), ranks), ranks)
        )
        == []
    )
