import pytest

from tests.support.results import rows, shuffled_columns
from tillhouse.frames import literal_frame
from tillhouse.operators import deliveries
from tillhouse.operators.deliveries import (
    drop_unchanged_records,
    get_earliest_records,
    latest,
    once,
    with_batch_span,
)


@pytest.fixture
def sent(spark):
    history = [
        (1, 0, None),
        (1, 1, None),
        (1, 2, "a"),
        (1, 2, "a"),
        (1, 3, "a"),
        (1, 5, None),
    ]
    return literal_frame(
        spark, [*history, (2, 1, "b")], "id bigint, batch_no bigint, city string"
    )


def test_removes_duplicates_within_batch(sent):
    assert rows(once(sent, "id")) == rows(sent.distinct())


def test_latest_and_earliest_records_preserve_nulls(sent):
    assert rows(latest(sent, "id")) == [(1, 5, None), (2, 1, "b")]
    assert rows(get_earliest_records(sent, "id")) == [(1, 0, None), (2, 1, "b")]


def test_change_detection_is_null_safe(sent):
    changed_df = drop_unchanged_records(once(sent, "id"), "id", ["city"])
    assert rows(changed_df) == [(1, 0, None), (1, 2, "a"), (1, 5, None), (2, 1, "b")]


def test_batch_span_ends_at_next_record_version(sent):
    spans_df = with_batch_span(once(sent, "id"), "id").filter("id = 1")
    assert rows(spans_df, "from_batch", "until_batch") == [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 5),
        (5, None),
    ]


def test_splits_duplicate_candidates_without_shuffling_payload(sent):
    duplicates_df, unique_df = deliveries.split_duplicate_candidates(
        sent, "id", "batch_no"
    )
    assert rows(duplicates_df) == [(1, 2, "a")] * 2
    assert rows(duplicates_df.union(unique_df)) == rows(sent)
    assert not any("city" in columns for columns in shuffled_columns(unique_df))
