from math import prod
from random import Random

import pytest

from tests.support.results import rows
from tillhouse.frames import literal_frame
from tillhouse.operators.naive_bayes import predict_leave_one_out

SMOOTHING = 0.5


def collect_predictions(spark, examples):
    df = literal_frame(spark, examples, "id int, label string, features array<string>")
    predictions_df = predict_leave_one_out(df, "id", smoothing=SMOOTHING)
    return [row[1:] for row in rows(predictions_df, "id", "predicted", "probability")]


def test_predictions_match_brute_force_leave_one_out(spark):
    rng = Random(2)
    examples = [
        (i, rng.choice(["x", "y", "z", None]), rng.sample("abcdefg", rng.randint(0, 3)))
        for i in range(60)
    ]
    vocab_size = len({feature for *_, features in examples for feature in features})
    for (i, _, features), (predicted, probability) in zip(
        examples, collect_predictions(spark, examples)
    ):
        scores = {}
        for label in "xyz":
            train_samples = [
                sample
                for j, sample_label, sample in examples
                if j != i and sample_label == label
            ]
            denominator = sum(map(len, train_samples)) + SMOOTHING * vocab_size
            counts = (
                sum(feature in sample for sample in train_samples)
                for feature in features
            )
            scores[label] = (len(train_samples) + 1) * prod(
                (count + SMOOTHING) / denominator for count in counts
            )
        assert scores[predicted] == pytest.approx(max(scores.values()))
        assert probability == pytest.approx(scores[predicted] / sum(scores.values()))


def test_label_unique_to_held_out_row_is_not_predicted(spark):
    examples = [
        (1, "only", ["p", "q", "r", "s"]),
        (2, "usual", ["a"]),
        (3, "usual", ["a", "b"]),
    ]
    assert collect_predictions(spark, examples)[0] == ("usual", 1.0)


def test_predictions_are_null_without_labels(spark):
    assert (
        collect_predictions(spark, [(1, None, ["a"]), (2, None, [])])
        == [(None, None)] * 2
    )
