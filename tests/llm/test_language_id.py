from itertools import pairwise, product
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
from tillhouse.llm.language_id import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)

# Syllables used to generate text in each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi ter sun",
    "bb": "sch ung ie ber tz",
    "cc": "да но ски ве ра",
}


def make_labelled_df(spark, examples):
    return literal_frame(spark, examples, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (lang, prose(Random(0), 500, syllables))
        for lang, syllables in SYLLABLES.items()
    ]
    examples += [(None, "no label"), ("aa", None), ("digits", "123")]
    return train_language_model(make_labelled_df(spark, examples))


def predict_languages(spark, model, texts):
    predictions_df = identify_languages(
        with_conflicting_columns(make_documents(spark, texts)), model
    )
    return [
        row[1:] for row in rows(predictions_df, "doc_id", "lang_pred", "score", "spans")
    ]


def test_viterbi_finds_highest_scoring_path():
    lengths = np.array([3, 0, 6, 1, 6, 5, 0])
    scores = np.random.default_rng(0).normal(size=(lengths.sum(), 3))
    paths = viterbi_decode(scores, lengths, 0.7)

    def score_path(emissions, path):
        return emissions[range(len(emissions)), list(path)].sum() - 0.7 * sum(
            a != b for a, b in pairwise(path)
        )

    boundaries = np.cumsum(lengths)[:-1]
    for emissions, path in zip(
        np.split(scores, boundaries), np.split(paths, boundaries), strict=True
    ):
        best_score = max(
            score_path(emissions, candidate)
            for candidate in product(range(3), repeat=len(emissions))
        )
        assert score_path(emissions, path) == pytest.approx(best_score)


def test_training_ignores_examples_without_label_or_letters(model):
    assert model.languages == ["aa", "bb", "cc"]


def test_reports_spans_for_mixed_language_text(spark, model):
    rng = Random(1)
    a, b, c = (
        prose(rng, n_words, syllables)
        for n_words, syllables in zip((30, 90, 1), SYLLABLES.values())
    )
    mixed_result, foreign_word_result = predict_languages(
        spark, model, [f"{a}. {b.upper()} {c}!", f"{a} ung {a}"]
    )
    b_start, c_start = len(a) + 2, len(a) + len(b) + 3
    spans = [
        (0, len(a), "aa"),
        (b_start, c_start - 1, "bb"),
        (c_start, c_start + len(c), "cc"),
    ]
    b_fraction = len(b.replace(" ", "")) / len((a + b + c).replace(" ", ""))
    assert mixed_result == ("bb", pytest.approx(b_fraction), spans)
    assert foreign_word_result == ("aa", pytest.approx(1), [(0, 2 * len(a) + 5, "aa")])


def test_long_text_is_not_truncated(spark, model):
    rng = Random(2)
    text = (
        f"{prose(rng, 20_000, SYLLABLES['aa'])} {prose(rng, 30_000, SYLLABLES['bb'])}"
    )
    assert predict_languages(spark, model, [text, text])[1][0] == "bb"


def test_handles_edge_case_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3", "́"]
    for text, (lang, score, spans) in zip(
        texts, predict_languages(spark, model, texts), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert lang in model.languages and 0 <= score <= 1
        else:
            assert (lang, score, spans) == ("und", 0, [])
    assert predict_languages(spark, model, ["καλημέρα"]) == [("aa", 0, [(0, 8, "aa")])]


def test_handles_empty_inputs(spark, model):
    assert predict_languages(spark, model, []) == []
    empty_model = train_language_model(make_labelled_df(spark, []))
    assert (
        predict_languages(spark, empty_model, ["words", None]) == [("und", 0, [])] * 2
    )
