"""End-to-end pipeline tests on a synthetic corpus with documents targeting each filter stage."""

from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support.results import rows
from tillhouse.frames import literal_frame
from tillhouse.storage.scratch import materialize

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LEAKED_TEXT = prose(Random(0), 12)


def write_tables(spark, folder, texts, lang="aa") -> str:
    doc_rows = [
        (doc_id, text, None if doc_id == 1 else lang, None, len(text or ""))
        for doc_id, text in texts
    ]
    docs = with_conflicting_columns(literal_frame(spark, doc_rows, SCHEMA))
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = literal_frame(spark, [(1, LEAKED_TEXT)], "item_id long, text string")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = Random(1)
    clean_rows = [(doc_id, prose(rng, 60)) for doc_id in (None, *range(8))]
    long_text = prose(rng, 100_000)
    removed_by_stage = {
        "language_id": [(20, None), (21, ""), (22, "12 + 3"), (23, "καλημέρα κόσμε")],
        "line_dedup": [(30, clean_rows[3][1]), (31, clean_rows[3][1] + "!")],
        "simhash_near_dedup": [(40, f"{long_text} {prose(rng, 3)}"), clean_rows[4]],
        "benchmark_decontamination": [
            (50, f"{prose(rng, 40)}, {LEAKED_TEXT.upper()}.")
        ],
    }
    retained_rows = [
        *clean_rows,
        (10, long_text),
        (11, f"{clean_rows[5][1]}\nkalo miter"),
    ]
    sf_dir = write_tables(
        spark, tmp_path, sum(removed_by_stage.values(), retained_rows)
    )

    docs = input_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
        del removed_by_stage[name]
        expected_ids = [
            doc_id for doc_id, _ in sum(removed_by_stage.values(), retained_rows)
        ]
        assert docs.dtypes == input_df.dtypes
        assert sorted(map(str, expected_ids)) == sorted(
            str(row.doc_id) for row in docs.collect()
        ), name

    expected_rows = [*retained_rows[:-1], (11, "kalo miter")]
    actual_rows = rows(docs, "doc_id", "text", "n_chars", "lang", "score", "spans")
    assert actual_rows == [
        (doc_id, text, len(text), "aa", "mine", "mine")
        for doc_id, text in expected_rows
    ]
    encoded_df = encode(spark, docs, sf_dir).selectExpr(
        "doc_id", "lossless AND n_tokens > 0"
    )
    assert rows(encoded_df) == [(doc_id, True) for doc_id, _ in expected_rows]


def test_handles_corpus_without_language_labels(spark, tmp_path):
    sf_dir = write_tables(
        spark, tmp_path, [(1, "some words"), (2, "123"), (3, None)], lang=None
    )
    assert rows(corpus_pipeline.run(spark, sf_dir), "doc_id", "n_tokens") == [(1, 2)]


def test_handles_empty_corpus(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))) == []
