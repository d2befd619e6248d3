"""Tests for CSV parsing. All malformed files are synthetic."""

from random import Random

import pytest

from tests.support import by_hand
from tests.support.results import rows
from tillhouse.frames import literal_frame
from tillhouse.sources import csv_text
from tillhouse.sources.entities import CATEGORIES


def parse_contents(spark, *contents):
    files_df = literal_frame(spark, enumerate(contents), "file_id int, content string")
    return csv_text.parse_files(files_df)


def parse_records(spark, content):
    return rows(
        csv_text.extract_entity_records(parse_contents(spark, content), CATEGORIES)
    )


def test_quoted_fields_preserve_commas_quotes_and_line_breaks(spark):
    content = (
        '\ufeffcategory_id,category_name\r\n1,"a,""b""\r\nc"\r\n\r\n2, d"e \n"3"x,""'
    )
    assert parse_records(spark, content) == [
        (1, "1", 'a,"b"\r\nc', None),
        (2, "2", ' d"e ', None),
        (3, "3x", None, None),
    ]


def test_columns_resolve_to_first_exact_header_match(spark):
    content = "z,category_name,Category_Id,category_name,category_id\nx,first,8,second,1\nx,short"
    assert parse_records(spark, content) == [
        (1, "1", "first", None),
        (2, None, "short", None),
    ]


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (None, csv_text.NO_CONTENT),
        ("\ufeff\r\n\n", csv_text.NO_HEADER),
        ('a,b\n1,2\n3,"4""', csv_text.UNCLOSED_QUOTE),
        ("a,b\n1,2\n3,4,\n", csv_text.EXTRA_FIELDS),
        ("a,b\n", None),
    ],
)
def test_malformed_and_header_only_files_have_no_records(spark, content, problem):
    assert rows(parse_contents(spark, content), "problem", "records") == [(problem, [])]


def test_large_quoted_value_is_not_truncated(spark):
    value = 'a,"\n' * 200_000
    content = 'category_name\n"' + value.replace('"', '""') + '"'
    assert parse_records(spark, content) == [(1, None, value, None)]


def random_texts():
    rng = Random(4)
    tokens = ["a", "b", " ", ",", ",", '"', '""', "\n", "\r\n", "\r", "\ufeff"]
    return ["".join(rng.choices(tokens, k=rng.randint(0, 14))) for _ in range(4000)]


def test_parser_matches_reference_on_random_input(spark):
    texts = random_texts()
    actual = rows(
        parse_contents(spark, *texts), "file_id", "problem", "header", "records"
    )
    for text, (_, problem, header, records) in zip(texts, actual, strict=True):
        expected = by_hand.parse_csv(text)
        if expected and all(len(record) <= len(expected[0]) for record in expected):
            assert (problem, [header, *records]) == (None, expected), repr(text)
        else:
            assert problem and not records, repr(text)
