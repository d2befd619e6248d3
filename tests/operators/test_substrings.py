import pytest

from tests.support.results import rows
from tillhouse.frames import literal_frame
from tillhouse.operators import substrings

KEYS = ["mar", "mariano", "maria", "a.b", "ñu", 'it"s', "mar"]
TEXTS = [
    None,
    "",
    "mariano",
    "omar",
    "axb",
    "a.b",
    "el ñu",
    'it"s',
    "x" * 3000 + "ñu",
    "omar",
]


def find_last_matches(spark, keys):
    texts_df = literal_frame(spark, enumerate(TEXTS), "id int, text string")
    dictionary_df = literal_frame(spark, enumerate(keys), "place bigint, word string")
    result_df = substrings.with_last_match(
        texts_df, "text", dictionary_df, key="word", position="place"
    )
    return [position for _, position in rows(result_df, "id", "entry.place")]


@pytest.mark.parametrize("inline_limit", [1000, 2], ids=["inlined", "joined"])
def test_returns_last_dictionary_entry_with_substring_match(
    spark, monkeypatch, inline_limit
):
    monkeypatch.setattr(substrings, "MAX_INLINE_ENTRIES", inline_limit)
    expected = [
        max(
            (position for position, key in enumerate(KEYS) if key in (text or "")),
            default=None,
        )
        for text in TEXTS
    ]
    assert find_last_matches(spark, KEYS) == expected


def test_empty_dictionary_matches_nothing(spark):
    assert find_last_matches(spark, []) == [None] * len(TEXTS)
