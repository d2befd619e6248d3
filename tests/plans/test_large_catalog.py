from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from tests.support.deliveries import line, order, product, make_staging, write_tables
from tests.support.results import rows, shuffled_columns
from tillhouse import Staging, catch_up
from tillhouse.frames import literal_frame
from tillhouse.operators import joins
from tillhouse.plans.cleaning import tables
from tillhouse.plans.warehouse import star
from tillhouse.plans.warehouse.schema import FACT


@pytest.mark.parametrize("full_catalog", [False, True])
def test_unit_lookup_does_not_shuffle_order_lines(
    spark, configure, tmp_path, full_catalog
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    products = [product(n, unit="kg" if n % 2 else "unidad") for n in range(8000)]
    order_lines = [line(n, product_id=n, quantity="0.5") for n in (63, 64, 9001)]
    staging = Staging.from_folder(
        spark, write_tables(tmp_path, [*products, *order_lines])
    )
    lines_df = tables.build_clean_order_details(
        staging, tables.get_batch_units(staging) if full_catalog else None
    )
    assert rows(lines_df, "product_id", "quantity") == [
        (63, Decimal("0.5")),
        (64, 1),
        (9001, 1),
    ]
    assert not [
        columns for columns in shuffled_columns(lines_df) if "unit_price" in columns
    ]


def test_flag_matching_keys_is_exact_across_bigint_range(spark):
    schema = "id bigint, batch_no bigint"
    matched = [(-(2**63), 0), (-1, 0), (63, 1), (2**63 - 1, 0)]
    unmatched = [(None, 0), (-65, 0), (0, 0), (63, 0), (127, 1), (2**63 - 2, 0)]
    lookup_df = literal_frame(spark, [*matched, *matched, (None, 0)], schema)
    flagged_df = joins.flag_matching_keys(
        literal_frame(spark, matched + unmatched, schema), lookup_df, "id", "found"
    )
    assert rows(flagged_df.filter("found"), "id", "batch_no") == matched
    assert rows(flagged_df.filter("NOT found"), "id", "batch_no") == unmatched


@pytest.mark.slow
def test_stored_hashes_are_read_back_without_being_shuffled(spark, store, configure):
    catch_up(store, make_staging(spark, order(1), *map(line, range(4))))
    # Deliberately corrupt some stored values for this test.
    corrupted_columns = {
        "row_hash": expr("decode(order_detail_id, 1, 'wrong', 2, null, row_hash)"),
        "monto_bruto": expr("if(order_detail_id = 3, -monto_bruto, monto_bruto)"),
    }
    fact_df = store.write(FACT, store.read(FACT).withColumns(corrupted_columns))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert rows(star.sales(store), *fact_df.columns) == rows(fact_df)
    assert not [
        columns
        for columns in shuffled_columns(star.sales(store))
        if columns & set(corrupted_columns)
    ]
