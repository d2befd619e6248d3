import pytest

from tests.support.deliveries import line, order, make_staging
from tests.support.results import rows
from tillhouse import catch_up
from tillhouse.plans.warehouse import incremental


@pytest.mark.slow
def test_existing_sales_for_redelivered_tickets_are_read_without_shuffle(
    spark, store, configure, shuffles
):
    catch_up(
        store, make_staging(spark, order(1), line(1), order(2), line(2, order_id=2))
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffles.clear()
    existing_sales_df = incremental._read_existing_sales(
        store, spark.range(2, 9).toDF("order_id")
    )
    assert rows(existing_sales_df, "nro_ticket") == [(2,)]
    assert not [columns for columns in shuffles if "row_hash" in columns]
