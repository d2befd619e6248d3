"""Turn raw documents into training token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from tillhouse.llm import byte_bpe
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.documents import (
    held_out,
    pack_rows,
    read_table,
    materialize_and_clean_shuffle,
    unpack_rows,
    sanitize_text,
)
from tillhouse.llm.language_id import identify_languages, train_language_model
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.queries import RANK_FILE, tokenizer_path
from tillhouse.llm.simhash import drop_near_duplicates

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or isn't mostly in one known language.

    A null `lang` is filled with the predicted language. If there are no labeled documents to
    train on, only documents without letters are dropped.
    """
    model = train_language_model(docs.filter(~held_out()))
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified_df = identify_languages(pack_rows(docs), model).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return unpack_rows(identified_df, lang=coalesce("row.lang", "lang_pred"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line and drop documents left blank by deduplication."""
    deduped_df = dedup_lines(pack_rows(docs))
    retained_df = deduped_df.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
    return unpack_rows(retained_df, n_chars=length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, lossless round-trip flag and digests."""
    ranks = byte_bpe.read_ranks(tokenizer_path(RANK_FILE))
    is_lossless = col("decoded") == sanitize_text().cast("binary")
    return byte_bpe.round_trip(docs.select("doc_id", "text"), ranks).select(
        "doc_id",
        "n_tokens",
        "token_ids",
        is_lossless.alias("lossless"),
        *byte_bpe.digest_columns(),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
