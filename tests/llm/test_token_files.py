import struct
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support.results import rows
from tillhouse.llm import token_encoder, token_files
from tillhouse.llm.queries import TOKENIZER_FILE, tokenizer_path
from tillhouse.llm.token_encoder import TokenEncoder
from tillhouse.llm.token_files import TokenShard, read_token_files, write_token_files


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return tokenizer_path(TOKENIZER_FILE, tokenizer_dir)


def reference_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def expected_stored_documents(tokenizer_file, ordered_rows):
    expected, start = [], 0
    doc_ids, texts = zip(*ordered_rows, strict=True)
    for doc_id, ids in zip(
        doc_ids, reference_token_ids(tokenizer_file, texts), strict=True
    ):
        expected.append(
            (start, doc_id, len(ids) + 1, struct.pack(f"<{len(ids) + 1}I", *ids, 0))
        )
        start += len(ids) + 1
    return expected


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_memoization_preserves_token_ids(tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(token_encoder, "MAX_MEMO_BYTES", 20_000)
    path = tokenizer_path(name, tokenizer_dir)
    rng = Random(0)
    fragments = [*" \n \t\r  　\x85\x1c'.aé¿€я7", "'s", "Word", "<|endoftext|>"]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [""] * 60
    texts += ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    encoder = TokenEncoder(Path(path).read_text("utf-8"))
    text_array = pa.array(texts)
    batches = (
        encoder.encode(text_array[start : start + 25])
        for start in range(0, len(texts), 25)
    )
    assert [
        ids for batch in batches for ids in batch.to_pylist()
    ] == reference_token_ids(path, texts)


@pytest.mark.parametrize("sequence_length", [1, 16, 2048])
def test_documents_round_trip_in_id_order(
    spark, configure, monkeypatch, tmp_path, tokenizer_file, sequence_length
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(token_files, "CHUNK_SIZE", 100)
    rng = Random(1)
    texts = EDGE_CASE_TEXTS + [prose(rng, count) for count in (*range(60), 30_000)]
    ordered_rows = [
        (-5, "twice"),
        (-5, "twice"),
        *enumerate(texts),
        (None, "without an id"),
    ]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, rng.sample(ordered_rows, len(ordered_rows)))
    )
    output_uri = tmp_path.as_uri()
    manifest = write_token_files(
        docs, output_uri, tokenizer_file, end_id=0, sequence_length=sequence_length
    )
    # Simulate a truncated orphan file left by a lost executor.
    (tmp_path / "tokens-000000-stray.arrows").write_bytes(b"cut off")
    actual = rows(
        read_token_files(spark, output_uri), "start", "doc_id", "n_tokens", "token_ids"
    )
    assert manifest.count() > 1
    assert actual == expected_stored_documents(tokenizer_file, ordered_rows)


def test_shard_sequences_are_zero_copy_views(spark, tmp_path, tokenizer_file):
    text = prose(Random(2), 1001)
    docs, (ids,) = make_documents(spark, [text]), reference_token_ids(
        tokenizer_file, [text]
    )
    manifest = write_token_files(
        docs, str(tmp_path), tokenizer_file, end_id=7, sequence_length=64
    )
    path = str(tmp_path / manifest.first().file)
    allocated_before = pa.total_allocated_bytes()
    shard = TokenShard(path)
    (middle_ids, middle_mask), (last_ids, last_mask) = shard[5], shard[len(shard) - 1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert (
        middle_ids.dtype == np.uint16
        and middle_ids.tolist() == ids[320:384]
        and not middle_mask.false_count
    )
    assert len(last_ids) == 64
    assert last_ids[last_mask.to_pylist()].tolist() == [*ids, 7][64 * len(shard) - 64 :]


def test_empty_input_round_trips(spark, tmp_path, tokenizer_file):
    write_token_files(
        make_documents(spark, []), str(tmp_path), tokenizer_file, end_id=0
    )
    assert rows(read_token_files(spark, str(tmp_path))) == []
