from tests.support.deliveries import line, order, make_staging
from tests.support.results import rows
from tillhouse.plans.cleaning import quarantine
from tillhouse.sources.entities import ORDER_DETAILS, ORDERS


def test_orphan_join_excludes_lines_with_matching_orders(spark, monkeypatch):
    def lookup_spy(candidates_df, *args, lookup=quarantine.lookup, **kwargs):
        joined_ids.update(rows(candidates_df, "order_id"))
        return lookup(candidates_df, *args, **kwargs)

    joined_ids = set()
    monkeypatch.setattr(quarantine, "lookup", lookup_spy)
    source_rows = (
        order(1),
        line(10),
        order(2),
        line(11, order_id=3),
        line(12, order_id=None),
    )
    staging = make_staging(spark, *source_rows)
    orphans_df = quarantine.build_orphan_rejects(
        staging, staging.valid(ORDERS), staging.valid(ORDER_DETAILS)
    )
    assert rows(orphans_df, "identificador") == [(2,), (11,), (12,)]
    assert joined_ids == {(2,), (3,), (None,)}
