from decimal import Decimal

from tests.support.deliveries import line, make_staging
from tests.support.results import final_plan, rows
from tillhouse.frames import literal_frame
from tillhouse.plans.facts.rows import with_gross_amount
from tillhouse.plans.warehouse.gate import validate_sales

SALES_SCHEMA = (
    "batch_no bigint, order_detail_id bigint, "
    "cantidad_vendida decimal(12,2), precio_unitario decimal(12,2)"
)


def test_sales_are_validated_only_once(spark):
    source_rows = [(0, 1, Decimal(2), Decimal(5)), (0, 2, Decimal(0), Decimal(5))]
    sales_df = with_gross_amount(literal_frame(spark, source_rows, SALES_SCHEMA))
    valid_df, rejected_df = validate_sales(make_staging(spark, line(1, 0)), sales_df)
    assert rows(valid_df) == [(0, 1, 2, 5, 10)]
    assert rows(rejected_df, "source_id", "error_reason") == [
        (2, "cantidad_vendida CHECK")
    ]
    assert valid_df.inputFiles() and "concat_ws" not in final_plan(valid_df)
