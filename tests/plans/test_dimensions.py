from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.support.deliveries import (
    customer,
    line,
    order,
    product,
    run_date,
    shop,
    make_staging,
    write_tables,
)
from tests.support.results import assert_same_as_sql, rows
from tillhouse.functions.dates import BEGINNING_OF_TIME
from tillhouse.operators.versioning import TrackedColumn
from tillhouse.plans.dimensions import queries, replay
from tillhouse.plans.dimensions.model import CUSTOMER, DIMENSIONS, PRODUCT, STORE
from tillhouse.plans.statements import prepend_source_ctes


def collect_versions(spark, dimension, source_rows, *columns):
    return rows(
        replay.versions(make_staging(spark, *source_rows), dimension),
        "version",
        *columns,
    )


def test_only_location_change_creates_customer_version(spark):
    source_rows = [
        customer(1, 0),
        customer(1, 1, customer_type="Empresa"),
        customer(1, 2, city=None, customer_type="Mayorista"),
        customer(1, 3, city="No Informado"),
    ]
    assert collect_versions(
        spark, CUSTOMER, source_rows, "tipo_cliente", *queries.VALIDITY_COLUMNS
    ) == [
        (1, "Minorista", date(2020, 1, 1), run_date(2), False),
        (2, "Mayorista", run_date(2), None, True),
    ]


def test_tracked_columns_are_configurable(spark):
    dimension = replace(CUSTOMER, tracked=(TrackedColumn("tipo_cliente"),))
    source_rows = [
        customer(1, 0),
        customer(1, 1, city="Oberá"),
        customer(1, 2, customer_type="Empresa"),
    ]
    assert collect_versions(spark, dimension, source_rows, "opened_batch") == [
        (1, 0),
        (2, 2),
    ]


def test_price_drift_is_measured_against_current_version(spark):
    prices = ["10.00", "10.01", "10.02", "10.03", "10.01", "10.00"]
    source_rows = [
        product(1, batch_no, list_price=price) for batch_no, price in enumerate(prices)
    ]
    assert collect_versions(
        spark, PRODUCT, source_rows, "opened_batch", "precio_lista"
    ) == [
        (1, 0, Decimal("10.00")),
        (2, 2, Decimal("10.02")),
        (3, 5, Decimal("10.00")),
    ]


def test_category_comparison_trims_whitespace_and_is_case_sensitive(spark):
    names = [" Bebidas", "Bebidas\t", " BEBIDAS "]
    source_rows = [
        product(1, batch_no, category_name=name) for batch_no, name in enumerate(names)
    ]
    assert collect_versions(spark, PRODUCT, source_rows, "categoria_nombre") == [
        (1, " Bebidas"),
        (2, "BEBIDAS"),
    ]


def test_sku_deduplication_keeps_highest_product_id(spark):
    source_rows = [product(i, 1, sku="S", brand=str(i)) for i in (1, 3, 2)] + [
        product(4, 1, sku=None)
    ]
    assert collect_versions(
        spark, PRODUCT, source_rows, "marca_nombre", "fecha_inicio"
    ) == [(1, "3", run_date(1))]


def test_store_history_starts_at_first_valid_row(spark):
    source_rows = [
        shop(1, 0, surface_m2="0"),
        shop(1, 1, opening_date=None),
        shop(1, 2, surface_m2="1e2"),
    ]
    versions = collect_versions(
        spark, STORE, source_rows, "opened_batch", "fecha_inicio"
    )
    assert versions == [(1, 1, BEGINNING_OF_TIME)]


def test_product_deactivation_leaves_validity_gap(spark, tmp_path):
    source_rows = [
        product(1, batch_no, active_flag=flag) for batch_no, flag in enumerate("YNNY")
    ]
    versions_df = queries.scd2_product_with_deactivation(
        spark, write_tables(tmp_path, source_rows)
    )
    assert rows(versions_df, "fecha_inicio", "fecha_fin", "closed_by") == [
        (BEGINNING_OF_TIME, run_date(1), "DEACTIVATE"),
        (run_date(3), None, None),
    ]


def test_calendar_is_initially_contiguous_then_extended_on_demand(spark, tmp_path):
    source_rows = [
        order(1, order_date="2024-02-28"),
        order(2, order_date="2024-03-01"),
        order(3, 1, order_date="2024-06-01"),
        line(1, 1, order_id=3),
        order(4, 1, order_date="2024-07-01"),
    ]
    calendar_df = queries.dim_calendar_extended(
        spark, write_tables(tmp_path, source_rows)
    )
    assert rows(calendar_df, "sk_tiempo", "temporada", "added_batch") == [
        (20240228, "Verano", 0),
        (20240229, "Verano", 0),
        (20240301, "Otoño", 0),
        (20240601, "Invierno", 1),
    ]


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.name)
def test_initial_dimension_has_initial_versions_with_contiguous_keys(
    spark, dirty_dir, dimension
):
    dimension_df = getattr(queries, f"dim_{dimension.name}_initial")(spark, dirty_dir)
    initial_versions_sql = f"""
        SELECT * EXCLUDE opened_batch REPLACE (NULL::date AS fecha_fin, true AS es_actual)
        FROM scd2_{dimension.name} WHERE opened_batch = 0"""
    assert_same_as_sql(
        dimension_df.drop(dimension.surrogate_key),
        dirty_dir,
        prepend_source_ctes(initial_versions_sql),
    )
    keys = rows(dimension_df, dimension.surrogate_key, "version")
    assert keys == [(-1, 0), *((key, 1) for key in range(1, len(keys)))]


def test_surrogate_keys_are_sequential_and_stable_across_batches(
    spark, dirty_dir, dirty_rows, tmp_path
):
    keys_df = queries.dimension_surrogate_keys(spark, dirty_dir)
    versions_sql = (
        "SELECT dimension, business_key, version, opened_batch FROM dimension_versions"
    )
    assert_same_as_sql(
        keys_df.filter("sk > 0").drop("sk"),
        dirty_dir,
        prepend_source_ctes(versions_sql),
    )
    actual = rows(keys_df, "sk", "opened_batch", "dimension")
    for dimension in DIMENSIONS:
        surrogate_keys, batches, _ = zip(
            *(row for row in actual if row[-1] == dimension.name)
        )
        assert list(surrogate_keys) == [-1, *range(1, len(surrogate_keys))]
        assert list(batches) == sorted(batches)

    earlier_rows = [row for row in reversed(dirty_rows) if row.values["batch_no"] < 3]
    earlier_keys_df = queries.dimension_surrogate_keys(
        spark, write_tables(tmp_path, earlier_rows)
    )
    assert rows(earlier_keys_df) == rows(keys_df.filter("opened_batch < 3"))
