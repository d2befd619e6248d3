from tests.support.deliveries import line, order, make_staging
from tests.support.results import get_compression_codecs, rows
from tillhouse.plans.facts import replay


def test_sales_are_materialized_with_zstd_and_without_gross_amount(spark):
    order_line = line(1, 0, quantity="3", unit_price="4")
    sales_df = replay.materialize_all_sales(
        make_staging(spark, order(1, 0), order_line, order_line)
    )
    assert rows(sales_df, "monto_bruto") == [(12,)]
    assert "monto_bruto" not in spark.read.parquet(*sales_df.inputFiles()).columns
    assert get_compression_codecs(sales_df) == {"zstd"}
