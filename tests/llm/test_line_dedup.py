from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support.results import rows
from tillhouse.llm import buckets
from tillhouse.llm.edit_distance import within_edit_distance
from tillhouse.llm.line_dedup import dedup_lines


def edit_distance(first: str, second: str) -> int:
    prev_row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        row = [i]
        for j, b in enumerate(second, 1):
            row.append(min(row[-1] + 1, prev_row[j] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]


def brute_force_dedup(texts, max_edits=3, min_near_chars=32):
    def is_duplicate(line, seen_line):
        long_enough = min(len(line), len(seen_line)) >= min_near_chars
        return line == seen_line or (
            long_enough and within_edit_distance(line, seen_line, max_edits)
        )

    seen, results = [], []
    for doc_id, text in enumerate(texts):
        lines = text.split("\n") if text else []
        retained_lines = []
        for line in lines:
            stripped = line.strip(" \t\r")
            if not stripped or not any(
                is_duplicate(stripped, seen_line) for seen_line in seen
            ):
                retained_lines.append(line)
            seen.append(stripped)
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@settings(max_examples=1500, deadline=None, database=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 5))
def test_banded_edit_distance_matches_full_matrix(first, second, limit):
    assert within_edit_distance(first, second, limit) == (
        edit_distance(first, second) <= limit
    )


def test_banded_edit_distance_matches_full_matrix_on_long_similar_strings():
    rng = Random(1)
    for _ in range(300):
        first = "".join(rng.choices("ab", k=rng.randint(20, 80)))
        second = apply_random_edits(rng, first, rng.randint(0, 6), "ab")
        distance = edit_distance(first, second)
        assert all(
            within_edit_distance(first, second, limit) == (distance <= limit)
            for limit in range(6)
        )


@pytest.mark.parametrize(("max_edits", "slice_rows"), [(3, 1024), (3, 3), (2, 1024)])
def test_dedup_lines_matches_brute_force(spark, max_edits, slice_rows):
    rng = Random(max_edits)
    # Cover lengths on both sides of the near-duplicate minimum and of segment width changes.
    base_lines = [
        prose(rng, 90)[:length] for length in (*range(28, 70), 127, 128, 143, 144, 256)
    ]
    lines = [
        apply_random_edits(rng, base, rng.randint(0, 4))
        for base in base_lines
        for _ in range(8)
    ]
    lines += [f"Posted in the usual place by {prose(rng, 2)}" for _ in range(40)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    texts += EDGE_CASE_TEXTS * 2
    deduped_df = dedup_lines(
        make_documents(spark, texts), max_edits=max_edits, slice_rows=slice_rows
    )
    assert rows(deduped_df) == brute_force_dedup(texts, max_edits)


def test_templated_lines_yield_few_candidate_pairs_without_missing_near_duplicates(
    spark, monkeypatch
):
    joined_dfs, original_meet = [], buckets.meet

    def spy_meet(*args):
        joined_dfs.append(original_meet(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(buckets, "meet", spy_meet)
    rng = Random(4)
    template = "This entry was posted in the usual place by {} and is closed."
    names = (
        "".join(rng.choices("abcdefgh é𝒜", k=rng.randint(28, 40))) for _ in range(500)
    )
    lines = list(map(template.format, names))
    lines += [apply_random_edits(rng, line, rng.randint(1, 4)) for line in lines[:150]]
    rng.shuffle(lines)
    assert rows(
        dedup_lines(make_documents(spark, lines), slice_rows=8)
    ) == brute_force_dedup(lines)
    (n_candidate_pairs,) = (
        joined_dfs[0].selectExpr("sum(size(visitors) * size(hosts))").first()
    )
    assert n_candidate_pairs < 5 * len(lines)


@pytest.mark.parametrize("max_edits", [0, 1, 3])
def test_handles_many_minimum_length_near_duplicates(spark, max_edits):
    rng = Random(5)
    options = {"max_edits": max_edits, "min_near_chars": max_edits + 1}
    lines = ["".join(rng.choices("abcdef", k=rng.randint(1, 10))) for _ in range(200)]
    deduped_df = dedup_lines(make_documents(spark, lines), slice_rows=2, **options)
    assert rows(deduped_df) == brute_force_dedup(lines, **options)


def test_handles_duplicate_and_null_ids_long_lines_and_conflicting_columns(spark):
    long_line = prose(Random(2), 60_000)
    input_rows = [
        (None, "shared\nfrom the row without an id"),
        (1, " shared\r\n\nonce\nonce"),
        (1, " shared\r\n\nonce\nonce"),
        (2, long_line),
        (3, f"x{long_line[:200_000]}y{long_line[200_000:]}z"),
        (4, None),
    ]
    deduped_df = dedup_lines(
        with_conflicting_columns(make_documents_with_ids(spark, input_rows))
    )
    assert rows(deduped_df, "doc_id", "text", "n_removed", "line") == [
        (None, "shared\nfrom the row without an id", 0, "mine"),
        (1, "\nonce", 2, "mine"),
        (1, "\nonce", 2, "mine"),
        (2, long_line, 0, "mine"),
        (3, "", 1, "mine"),
        (4, None, 0, "mine"),
    ]


def test_handles_empty_input(spark):
    assert rows(dedup_lines(make_documents(spark, []))) == []
