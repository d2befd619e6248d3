"""All addresses, numbers, names and keys in these tests are synthetic."""

import re
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support.results import final_plan, rows
from tillhouse.llm.network import sigmoid
from tillhouse.llm.personal_data import candidate_spans, find_personal_data
from tillhouse.llm.weak_supervision import estimate_accuracies, fit_classifier


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted_digits = (
        digit * (pos % 2 + 1) for pos, digit in enumerate(extract_digits(value)[::-1])
    )
    return sum(sum(divmod(term, 10)) for term in weighted_digits) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def spans_by_rule(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts):
    return [
        row[1]
        for row in rows(
            find_personal_data(make_documents(spark, texts)), "doc_id", "spans"
        )
    ]


def test_rule_based_spans_match_reference_regexes(spark):
    rng = Random(0)
    fragments = [
        *"@.+- ()\n0a𝒜é",
        "1",
        "25",
        "256",
        "007",
        "x.y",
        "a@b.c",
        "1.2.3",
        "4111",
        " 1111",
    ]
    fragments += ["4111 1111 1111 1111", "+49 30 ", "5500-0000-0000-0004", "٣"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)]
    texts += EDGE_CASE_TEXTS
    actual = [
        [span[:3] for span in spans if span.by_rule]
        for spans in collect_spans(spark, texts)
    ]
    assert actual == list(map(spans_by_rule, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == set(RULES)


def test_labeling_functions_add_spans_without_false_positives(spark):
    expected = {
        "Write to jo.doe [at] post [dot] org today": [
            ("email", "jo.doe [at] post [dot] org")
        ],
        "Call (202) 555-0143 after six": [("phone", "(202) 555-0143")],
        "Call +1 (202) 555-0143 after six": [("phone", "+1 (202) 555-0143")],
        "My Amex is 3782 822463 10005.": [("card", "3782 822463 10005")],
        "IBAN: DE89 3704 0044 0532 0130 00": [("iban", "DE89 3704 0044 0532 0130 00")],
        "Their SSN is 219-09-9999": [("ssn", "219-09-9999")],
        f'token = "{"9f3a" * 10}"': [("secret", "9f3a" * 10)],
        "Ask Dr. Maria Tolvane about it": [("name", "Maria Tolvane")],
        "the host 2a01:4f8:0:1:2:3:4:5 is down": [("ip", "2a01:4f8:0:1:2:3:4:5")],
        f"Fixed in commit {'9f3a' * 10}": [],
        "Order no. 202-555-0143 has shipped": [],
        "The card 4111 1111 1111 1112 fails its check": [],
        "Meet at Thomas Street, near the Old Mill, at 12:30:45": [],
        prose(Random(0), 300).capitalize(): [],
    }
    for text, spans in zip(expected, collect_spans(spark, expected), strict=True):
        assert [(span.kind, text[span.start : span.end]) for span in spans] == expected[
            text
        ]


def test_handles_long_runs_many_matches_duplicate_rows_and_conflicting_columns(spark):
    long_runs = " x ".join(
        ["a" * 300_000, "1" * 300_000, "1 " * 200_000, "+" + "1(" * 100_000]
    )
    input_rows = [(None, "a@b.c"), (1, "é 1.2.3.4"), (1, "é 1.2.3.4"), (1, "nothing")]
    input_rows += [(2, long_runs + " a@b" + ".c" * 100_000), (3, "é a@b.c" * 20_000)]
    pii_df = find_personal_data(
        with_conflicting_columns(make_documents_with_ids(spark, input_rows))
    )
    summary_df = pii_df.selectExpr(
        "doc_id", "size(spans)", "try_element_at(spans, -1).end", "key"
    )
    assert rows(summary_df) == [
        (None, 1, 5, "mine"),
        (1, 0, None, "mine"),
        (1, 1, 9, "mine"),
        (1, 1, 9, "mine"),
        (2, 1, len(input_rows[4][1]), "mine"),
        (3, 20_000, 140_000, "mine"),
    ]


def test_handles_empty_input(spark):
    assert collect_spans(spark, []) == []


def test_query_plans_contain_no_python_udfs(spark):
    docs = make_documents(spark, ["a@b.c"])
    plans = final_plan(candidate_spans(docs)) + final_plan(find_personal_data(docs))
    assert not re.search("Python|Pandas|Arrow", plans)


def test_estimates_labeling_function_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((len(labels), 4)) < true_accuracies, labels, -labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated_accuracies = estimate_accuracies(
        patterns, np.full(len(counts), np.nan), counts
    )
    assert estimated_accuracies == pytest.approx(true_accuracies, abs=0.02)


def test_classifier_learns_feature_not_covered_by_labeling_functions():
    features = np.array([[0, 1, 0], [0, 0, 1]])
    labels = np.array([1.0, 0.0])
    weights = fit_classifier(features, labels, np.array([500, 500]), np.array([0.8]))
    assert sigmoid(features @ weights) == pytest.approx(labels, abs=0.1)
