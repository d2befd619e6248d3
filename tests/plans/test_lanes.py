import pytest

from tests.support.deliveries import line, order, make_staging
from tests.support.results import rows, shuffled_columns
from tillhouse import catch_up
from tillhouse.plans.facts.changelog import CHANGELOG_TABLE
from tillhouse.plans.warehouse.schema import FACT
from tillhouse.storage import blocks
from tillhouse.storage.blocks import BUCKET, BlockPartitioning


@pytest.mark.slow
def test_sales_and_changelog_ids_are_assigned_without_extra_shuffle(
    spark, store, shuffles, monkeypatch
):
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 3)
    high_order_id = 5_000_000
    staging = make_staging(
        spark,
        *(
            order(1, 0),
            line(1, 0),
            order(high_order_id, 0),
            line(2, 0, order_id=high_order_id),
        ),
        *(order(1, 1), line(1, 1, net_amount="7"), line(3, 1, order_id=None)),
        *(order(2000, 1), line(4, 1, order_id=2000), line(5, 1, order_id=2000)),
        *(order(3, 2), line(6, 2, order_id=3), line(7, 2, order_id=2000)),
    )
    catch_up(store, staging)
    sales = rows(store.read(FACT), "sk_venta", "order_detail_id", "monto_neto")
    assert sales == [(1, 1, 7), (2, 2, 10), (3, 4, 10), (4, 5, 10), (5, 6, 10)]
    changelog_df = store.read(CHANGELOG_TABLE)
    assert rows(changelog_df, "id_cambio") == [
        (change_id,) for change_id in range(1, 8)
    ]
    changes = rows(
        changelog_df.where("line_count > 0"),
        "order_detail_id",
        "line_count",
        "net_change",
    )
    assert changes == [(1, 1, -3), (4, 2, 20), (6, 1, 10)]
    assert not [columns for columns in shuffles if "hash_nuevo" in columns]
    assert (
        len([columns for columns in shuffles if "monto_neto" in columns]) == 1
    ), "the corrected row"


def test_partition_count_scales_with_rows_without_splitting_buckets(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 100)
    partitioned_df = BlockPartitioning("id").in_lanes(
        spark.range(0, 3_000_000, 1000), 3000
    )
    assert len(shuffled_columns(partitioned_df)) == 1
    assignments_pdf = partitioned_df.selectExpr(
        BUCKET, "spark_partition_id() AS task"
    ).toPandas()
    assert assignments_pdf.groupby(BUCKET)["task"].nunique().max() == 1
    assert assignments_pdf["task"].nunique() > 20
