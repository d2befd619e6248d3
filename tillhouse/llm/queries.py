"""Queries that run each corpus operator on a full table with production settings.

Every query takes `(spark, data_dir)`. Large outputs, such as token ids, are reported as digests
so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillhouse.llm import byte_bpe, top_k
from tillhouse.llm.decontamination import benchmark_overlap
from tillhouse.llm.documents import held_out, read_table
from tillhouse.llm.html_examples import generate_example_pages
from tillhouse.llm.language_id import identify_languages, train_language_model
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.main_text import extract_main_text, train_block_tree
from tillhouse.llm.personal_data import find_personal_data
from tillhouse.llm.quality import score_quality, train_quality_model
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.storage.scratch import new_scratch_path

QUALITY_THRESHOLD = 0.7
END_OF_DOCUMENT_ID = 0
VECTOR_SCALE = 64
QUERY_ID_STEP = 20
NUM_NEIGHBOURS = 20
TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or within three edits."""
    return dedup_lines(_read_texts(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""
    pii_df = find_personal_data(_read_texts(spark, data_dir))
    rule_spans = F.filter("spans", lambda span: span.by_rule)

    def count_rule_spans(kind: str) -> Column:
        return size(F.filter(rule_spans, lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return pii_df.select(
        "doc_id",
        *(
            count_rule_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans. Training excludes held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality. Training excludes held-out labels."""
    docs = _read_texts(spark, data_dir)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(
        pages, train_block_tree(generate_example_pages(spark))
    )
    return extracted.drop("html").withColumn("n_chars", length("text").cast("long"))


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back to report offsets and checksums."""
    folder = new_scratch_path(spark)
    tokenizer_file = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    write_token_files(
        _read_texts(spark, data_dir), folder, tokenizer_file, end_id=END_OF_DOCUMENT_ID
    )
    tokens_df = read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return top_k.top_inner_products(queries, vectors, NUM_NEIGHBOURS)


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return the token count and digests of the ids and text."""
    ranks = byte_bpe.read_ranks(tokenizer_path(RANK_FILE, tokenizer_dir))
    decoded = byte_bpe.round_trip(_read_texts(spark, data_dir), ranks)
    return decoded.select("doc_id", "n_tokens", *byte_bpe.digest_columns())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and report the matched items."""
    overlap_df = benchmark_overlap(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
