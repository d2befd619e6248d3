from tests.support.deliveries import customer, order, write_tables
from tests.support.results import rows
from tillhouse import Staging
from tillhouse.plans.cleaning.job import clean
from tillhouse.sources.entities import ORDERS


def test_orders_are_not_shuffled_when_few_customers_are_merged(
    spark, store, configure, tmp_path, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    customers = [
        *map(customer, range(1, 5000)),
        customer(5000, customer_name="Cliente 1"),
    ]
    data_dir = write_tables(tmp_path / "in", [*customers, order(1, customer_id=5000)])
    clean(store, Staging.from_folder(spark, data_dir))
    assert rows(
        store.read(ORDERS.clean_table), "source_customer_id", "customer_id"
    ) == [(5000, 1)]
    assert not [columns for columns in shuffles if "source_customer_id" in columns]
