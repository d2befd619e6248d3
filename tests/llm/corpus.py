"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.frames import literal_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t \r\n \x0b\x0c",
    "?!",
    "one",
    "Two WORDS",
    "nul\x00 inside",
    "İstanbul STRASSE ß ǅ",
    "non breaking   em　 space\u0085 \x1c x",
    "emoji 👩‍👩‍👧 and 𝒜 beyond the basic plane",
    "日本語の文章には空白がない。",
    "é ́",
    "it's   we'll \n\n\n don't  \n x <|endoftext|> !",
]

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "doc row key count place line words score spans fingerprint rank blocks start".split()


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame with sequential ids starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return literal_frame(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def prose(
    rng: Random, n_words: int, syllables: str = "ka lo mi ter sun va ri on el pa"
) -> str:
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(
    rng: Random, text: str, n_edits: int, alphabet: str = "abcé𝒜"
) -> str:
    """Apply `n_edits` random character insertions, deletions or substitutions to `text`."""
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randint(0, len(text)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        text = text[:pos] + rng.choice(alphabet) * n_inserted + text[pos + n_deleted :]
    return text
