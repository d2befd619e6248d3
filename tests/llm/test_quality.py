from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support.results import rows
from tillhouse.frames import literal_frame
from tillhouse.llm.network import fit_temperature, fit_network, sigmoid
from tillhouse.llm.quality import score_quality, train_quality_model, train_word_vectors


def make_labels(spark, label_rows):
    return literal_frame(spark, label_rows, "doc_id long, quality int")


def generate_corpus(seed: int, size: int) -> list[str]:
    """Generate clean prose at odd indices and one of three kinds of corrupted text at even ones."""
    rng = Random(seed)
    corruptions = [
        " | ".join,
        lambda words: "!! ".join(words).upper(),
        lambda words: f"{words[0]} " * len(words),
    ]
    texts = [prose(rng, rng.randint(20, 80)) for _ in range(size)]
    return [
        text if i % 2 else rng.choice(corruptions)(text.split())
        for i, text in enumerate(texts)
    ]


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(5, 3, size=(3000, 2))
    labels = ((features - 5).prod(axis=1) > 0).astype(float)
    network = fit_network(features[:2000], labels[:2000])
    assert (
        np.mean((network.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.96
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.07)


def test_word_vectors_do_not_depend_on_partitioning(spark):
    docs = make_documents(spark, generate_corpus(0, 30) + EDGE_CASE_TEXTS)
    assert np.array_equal(
        train_word_vectors(docs), train_word_vectors(docs.coalesce(1))
    )


def test_scores_unseen_and_edge_case_texts(spark):
    label_rows = [(i, i % 2) for i in range(400)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 7),
    ]
    train_df = with_conflicting_columns(
        make_documents(spark, generate_corpus(1, 400) + EDGE_CASE_TEXTS)
    )
    model = train_quality_model(
        train_df, make_labels(spark, label_rows), max_examples=300
    )

    text_with_trailing_noise = prose(Random(0), 2000) + " | sun" * 100_000
    texts = [*generate_corpus(2, 100), text_with_trailing_noise, *EDGE_CASE_TEXTS]
    scored_df = score_quality(
        with_conflicting_columns(make_documents(spark, texts)), model
    )
    scores = [score for _, score in rows(scored_df, "doc_id", "score")]
    assert [score >= 0.7 for score in scores[:101]] == [i % 2 == 1 for i in range(101)]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[texts.index(None)] == scores[texts.index("")] == scores[texts.index(" ")]
    )


def test_handles_empty_inputs(spark):
    model = train_quality_model(make_documents(spark, []), make_labels(spark, []))
    assert (
        rows(score_quality(make_documents(spark, ["text", None]), model), "score")
        == [(0.5,)] * 2
    )
    assert rows(score_quality(make_documents(spark, []), model)) == []
