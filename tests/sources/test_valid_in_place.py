import pytest

from tests.support.results import rows
from tillhouse import Staging
from tillhouse.operators import joins
from tillhouse.sources.entities import ORDER_DETAILS


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_valid_in_place_matches_valid_for_order_lines(
    spark, dirty_dir, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    staging = Staging.from_folder(spark, dirty_dir)
    assert rows(staging.valid_in_place(ORDER_DETAILS)) == rows(
        staging.valid(ORDER_DETAILS)
    )
