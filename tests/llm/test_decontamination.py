import re
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support.results import rows
from tillhouse.frames import literal_frame
from tillhouse.llm.decontamination import benchmark_overlap, drop_contaminated

BOTH_JOIN_STRATEGIES = pytest.mark.parametrize(
    "settings", [{}, {"max_broadcast_bytes": 0}], ids=str
)


def make_benchmark(spark, items):
    return literal_frame(spark, items, "item_id long, text string")


def words_of(text):
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_overlap(texts, items):
    ngram_index = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).add(str(item_id))
    results = []
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, words in enumerate(map(words_of, texts)):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_ids - {"None"}))
        )
    return results


@BOTH_JOIN_STRATEGIES
def test_ngram_overlap_matches_brute_force(spark, settings):
    rng = Random(5)
    items = [
        (item_id, prose(rng, length))
        for item_id, length in enumerate([*range(2, 14), 30, 30, 60])
    ]
    items += [
        (20, "ha " * 25),
        (21, "ONE"),
        (22, "?"),
        (23, None),
        (None, "two words"),
        items[-1],
    ]
    items += [(100, items[12][1])]
    texts = [*EDGE_CASE_TEXTS, "ha, " * 9, "HA " * 10, "ha " * 5000]
    for _ in range(300):
        item_words = words_of(rng.choice(items)[1])
        start = rng.choice([0, rng.randrange(len(item_words) + 1)])
        passage = rng.choice([" ", ", ", "\n"]).join(
            item_words[start:][: rng.randint(7, 14)]
        )
        padding = [prose(rng, rng.choice([0, 1, 20])) for _ in range(2)]
        texts.append(f" {passage.title()} ".join(padding))
    overlap_df = benchmark_overlap(
        make_documents(spark, texts), make_benchmark(spark, items), **settings
    )
    assert rows(
        overlap_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == brute_force_overlap(texts, items)


@BOTH_JOIN_STRATEGIES
def test_reports_spans_for_duplicate_rows_and_match_at_end_of_long_text(
    spark, settings
):
    long_text = prose(Random(6), 500_000)
    input_rows = [
        (None, "é Big, QUESTION; no big question"),
        *[(1, f"{long_text} big question")] * 2,
    ]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, [*input_rows, (2, "big"), (3, "question")])
    )
    overlap_df = benchmark_overlap(
        docs, make_benchmark(spark, [(7, "Big question?")]), **settings
    )
    trailing_match = (1, [(len(long_text) + 1, len(long_text) + 13)])
    expected = [
        (None, [(2, 15), (20, 32)]),
        trailing_match,
        trailing_match,
        (2, []),
        (3, []),
    ]
    assert rows(overlap_df, "doc_id", "spans") == expected


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = with_conflicting_columns(
        make_documents(spark, ["a big question", "clean", None])
    )
    clean_df = drop_contaminated(docs, make_benchmark(spark, [(7, "Big question?")]))
    assert (clean_df.columns, rows(clean_df)) == (
        docs.columns,
        rows(docs.filter("doc_id > 0")),
    )


def test_handles_empty_inputs(spark):
    overlap_df = benchmark_overlap(
        make_documents(spark, ["some text"]), make_benchmark(spark, [])
    )
    assert rows(overlap_df, "n_words", "n_hit", "item_ids") == [(2, 0, [])]
    assert (
        rows(
            benchmark_overlap(
                make_documents(spark, []), make_benchmark(spark, [(1, "a")])
            )
        )
        == []
    )
