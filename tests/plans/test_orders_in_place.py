from tests.support.deliveries import order, make_staging
from tests.support.results import rows
from tillhouse.operators import deliveries
from tillhouse.plans.cleaning import tables


def test_deduplication_shuffles_only_duplicate_orders(spark, monkeypatch):
    def deduplicate_spy(candidates_df, *keys, deduplicate=deliveries.once):
        shuffled_ids.extend(rows(candidates_df, "order_id"))
        return deduplicate(candidates_df, *keys)

    shuffled_ids = []
    staging = make_staging(spark, order(1), order(2), order(2), order(1, 1))
    survivors_df = tables.survivor_ids(staging)
    monkeypatch.setattr(deliveries, "once", deduplicate_spy)
    orders_df = tables.build_clean_orders(staging, survivors_df)
    assert rows(orders_df, "order_id", "batch_no") == [(1, 0), (1, 1), (2, 0)]
    assert shuffled_ids == [(2,), (2,)]
