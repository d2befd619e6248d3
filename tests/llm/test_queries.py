"""Test queries on full sample tables against brute force, reference libraries or held-out labels."""

import html
import re
import zlib
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import test_decontamination, test_simhash
from tests.llm.test_byte_bpe import encode_unchunked
from tests.llm.test_line_dedup import brute_force_dedup as lines_by_brute_force
from tests.llm.test_personal_data import RULES, spans_by_rule
from tests.llm.test_token_files import expected_stored_documents
from tests.support.results import assert_same_as_sql, rows
from tillhouse.llm import queries
from tillhouse.llm.byte_bpe import read_ranks
from tillhouse.plans.statements import statement


@pytest.fixture(scope="module")
def data_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_texts(data_dir)


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_texts(data_dir):
    text_by_id = {row["doc_id"]: row["text"] for row in table(data_dir, "documents")}
    return [text_by_id[doc_id] for doc_id in range(len(text_by_id))]


def sha256_hex(value):
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def with_columns(df, schema_prefix):
    assert ", ".join(map(" ".join, df.dtypes)).startswith(schema_prefix)
    return df


def test_deduplicated_lines(spark, samples):
    data_dir = str(samples / "sf0.001")
    expected = lines_by_brute_force(read_texts(data_dir))
    assert rows(queries.deduplicated_lines(spark, data_dir)) == expected


def test_personal_data_spans(spark, data_dir, texts):
    counts = "".join(f"n_{kind} bigint, " for kind in RULES)
    result_df = queries.personal_data_spans(spark, data_dir)
    actual = rows(
        with_columns(
            result_df, f"doc_id bigint, {counts}base_sha256 string, spans string"
        )
    )
    for text, (_, *counts, base_digest, spans) in zip(texts, actual, strict=True):
        expected_spans = spans_by_rule(text)
        span_strings = [":".join(map(str, span)) for span in expected_spans]
        assert counts == [
            [span[0] for span in expected_spans].count(kind) for kind in RULES
        ]
        assert base_digest == sha256_hex(",".join(span_strings))
        secret_matches = re.finditer(r'(?i)token = "(\w+)"', text or "")
        assert spans == ",".join(
            span_strings + [f"secret:{m.start(1)}:{m.end(1)}" for m in secret_matches]
        )


def test_document_languages(spark, data_dir):
    schema = "doc_id bigint, held_out boolean, lang_pred string, score double"
    actual = with_columns(queries.document_languages(spark, data_dir), schema).collect()
    labels = {
        row["doc_id"]: row["text"] and row["lang"]
        for row in table(data_dir, "documents")
    }
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in actual
    )
    eval_rows = [row for row in actual if row.held_out and labels[row.doc_id]]
    assert sum(row.lang_pred == labels[row.doc_id] for row in eval_rows) > 0.98 * len(
        eval_rows
    )


def test_simhash_groups(spark, data_dir, texts):
    schema = "doc_id bigint, fingerprint string, component_id bigint"
    actual = rows(with_columns(queries.simhash_groups(spark, data_dir), schema))
    expected = test_simhash.brute_force_groups(texts)
    assert actual == [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected
    ]


def test_quality_scores(spark, data_dir):
    schema = "doc_id bigint, held_out boolean, score double, predicted int"
    actual = with_columns(queries.quality_scores(spark, data_dir), schema).collect()
    labels = {row["doc_id"]: row["quality"] for row in table(data_dir, "labels")}
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in actual
    )
    for label, min_recall in ((1, 0.95), (0, 0.8)):
        eval_rows = [
            row for row in actual if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(row.predicted == label for row in eval_rows) > min_recall * len(
            eval_rows
        )


@pytest.mark.parametrize("query", [queries.document_languages, queries.quality_scores])
def test_held_out_labels_do_not_leak(spark, samples, tmp_path, query):
    data_dir = str(samples / "sf0.001")
    for name, wrong_labels in (
        ("documents", {"lang": "xx", "source": "xx"}),
        ("labels", {"quality": 0}),
    ):
        input_rows = table(data_dir, name)
        relabeled = [
            row | wrong_labels if is_held_out(row["doc_id"]) else row
            for row in input_rows
        ]
        pq.write_table(pa.Table.from_pylist(relabeled), tmp_path / f"{name}.parquet")
    assert rows(query(spark, str(tmp_path))) == rows(query(spark, data_dir))


def test_page_main_texts(spark, data_dir):
    def extract_article(page):
        inner_html = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", inner_html)
        )
        text = "\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    schema = "page_id bigint, url string, text string, n_chars bigint"
    actual = rows(with_columns(queries.page_main_texts(spark, data_dir), schema))
    assert actual == sorted(map(extract_article, table(data_dir, "pages")))


def test_token_file_index(spark, data_dir, texts, tokenizer_dir):
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    actual = rows(
        with_columns(queries.token_file_index(spark, data_dir, tokenizer_dir), schema)
    )
    expected = expected_stored_documents(
        queries.tokenizer_path(queries.TOKENIZER_FILE), list(enumerate(texts))
    )
    assert actual == [
        (doc_id, start, n_tokens, zlib.crc32(ids))
        for start, doc_id, n_tokens, ids in expected
    ]


def test_nearest_embeddings(spark, data_dir):
    schema = "query_id bigint, rank int, vec_id bigint, score bigint"
    result_df = with_columns(queries.nearest_embeddings(spark, data_dir), schema)
    assert_same_as_sql(result_df, data_dir, statement("nearest_embeddings"))


def test_byte_bpe_digests(spark, data_dir, texts, tokenizer_dir):
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    actual = rows(
        with_columns(queries.byte_bpe_digests(spark, data_dir, tokenizer_dir), schema)
    )
    packed_ids = encode_unchunked(
        read_ranks(queries.tokenizer_path(queries.RANK_FILE)), texts
    )
    assert actual == [
        (doc_id, len(ids) // 4, sha256_hex(ids), sha256_hex(texts[doc_id] or ""))
        for doc_id, ids in enumerate(packed_ids)
    ]


def test_benchmark_contamination(spark, data_dir, texts):
    base_schema = "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint"
    result_df = queries.benchmark_contamination(spark, data_dir)
    actual = rows(
        with_columns(
            result_df, f"{base_schema}, items_sha256 string, contaminated boolean"
        )
    )
    items = [(item["item_id"], item["text"]) for item in table(data_dir, "benchmark")]
    assert actual == [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256_hex(",".join(item_ids)),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in test_decontamination.brute_force_overlap(
            texts, items
        )
    ]
