from tests.support.deliveries import customer, make_staging
from tests.support.results import rows
from tillhouse.operators import deliveries
from tillhouse.plans.cleaning import tables


def test_customers_are_projected_to_ids_before_deduplication(spark, monkeypatch):
    def deduplicate_spy(df, *keys, deduplicate=deliveries.once):
        shuffled_columns.update(df.columns)
        return deduplicate(df, *keys)

    shuffled_columns = set()
    duplicate = customer(2, customer_name="Cliente 1")
    monkeypatch.setattr(deliveries, "once", deduplicate_spy)
    survivors_df = tables.survivor_ids(
        make_staging(spark, customer(1), duplicate, duplicate)
    )
    assert rows(survivors_df) == [(0, 1, 1), (0, 2, 1)]
    assert shuffled_columns == {"batch_no", "customer_id", "id_sobreviviente"}
