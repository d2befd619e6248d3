"""Test reports and data quality checks on small inputs against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.deliveries import (
    customer,
    line,
    order,
    product,
    run_date,
    make_source_row,
    shop,
    write_tables,
)
from tests.support.results import rows
from tillhouse.catalog import QUERIES
from tillhouse.sources.entities import EMPLOYEES

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
HALF = Decimal("0.5")


@pytest.fixture
def result(spark, tmp_path_factory):
    """Return a function that runs a query on the given source rows and collects sorted results."""

    def run_query(query_name, *source_rows, where="true", **kwargs):
        data_dir = write_tables(
            tmp_path_factory.mktemp("tables"), source_rows, **kwargs
        )
        return rows(QUERIES[query_name](spark, data_dir).filter(where))

    return run_query


def make_landing_records(*files):
    fields = ("drop_id", "file_name", "content")
    return [
        {"file_id": file_id, "load_type": "i", **dict(zip(fields, file, strict=True))}
        for file_id, file in enumerate(files, 1)
    ]


def test_sale_on_store_version_boundary(result):
    source_rows = [
        shop(1),
        shop(1, 1, surface_m2="200"),
        order(1),
        order(3, store_id=9),
    ]
    source_rows += [order(2, order_date=str(run_date(1)), net_amount="50")]
    assert result("store_sales_per_m2", *source_rows) == [
        (1, 1, JANUARY, 100, 1, 10, 0.1),
        (1, 2, JANUARY, 200, 1, 50, 0.25),
    ]
    assert result("as_was_closed_interval", *source_rows) == [
        (1, 1, 1, date(2024, 1, 5), 1, False),
        (2, 1, 1, run_date(1), 2, True),
        (2, 2, 1, run_date(1), 2, False),
        (3, 0, 9, date(2024, 1, 5), 0, False),
    ]


def test_sales_by_customer_segment(result):
    orders = [
        order(1, order_date="2020-05-19"),
        order(2, order_date="2020-05-20", net_amount="20"),
    ]
    orders += [order(3), order(4, customer_id=None)]
    assert result(
        "sales_by_customer_segment", customer(1, customer_name="Juan Gil"), *orders
    ) == [
        ("Masculino", 20, "Minorista", 1, 1, 10, 10.0),
        ("Masculino", 30, "Minorista", 2, 1, 30, 15.0),
        ("No Informado", -1, "Desconocido", 1, 0, 10, 10.0),
    ]


def test_sales_by_employee(result):
    employees = [
        make_source_row(EMPLOYEES, n, employee_name=f"E{n}", role="Caja", store_id=n)
        for n in (1, 2)
    ]
    orders = [
        order(1, employee_id=1),
        order(2, employee_id=1),
        order(3, employee_id=3),
        order(4),
    ]
    orders += [order(5, employee_id=2, net_amount="20")]
    assert result("sales_by_employee", *employees, *orders) == [
        (1, 1, "E1", "Caja", True, 2, 1, 20, 1),
        (1, 2, "E2", "Caja", False, 1, 1, 20, 1),
        (1, 3, None, None, None, 1, 1, 10, 3),
    ]


def test_batch_presence(result):
    source_rows = [
        order(1),
        order(1),
        line(1, order_id=9),
        order(2, 1),
        line(2, 1, quantity="0"),
    ]
    assert result(
        "batch_presence", *source_rows, batches=3, where="entity = 'orders'"
    ) == [
        (0, "orders", 2, True, 2, 3, True),
        (1, "orders", 1, True, 2, 2, False),
        (2, "orders", 0, False, 0, 0, False),
    ]


def test_coercion_profile(result):
    surfaces = [" ", None, "12,50", "1e9", "-.5", "9", "10"]
    shops = [shop(n, surface_m2=surface) for n, surface in enumerate(surfaces)]
    assert result("coercion_profile", *shops, shops[0]) == [
        (0, "src_stores", "opening_date", 7, 0, 0, 7, "2015-01-01", "2015-01-01"),
        (0, "src_stores", "surface_m2", 7, 2, 2, 3, "-0.50", "10.00"),
    ]


def test_source_key_check(result):
    products = [product(1), product(1, 1), product(2, 1), product(2, 2, sku="P1")]
    assert result(
        "source_key_check", *products, product(3, sku="p1"), product(3, 1, sku=None)
    ) == [
        ("products", "CHANGED_KEY", "2", 2, 1, 2),
        ("products", "SHARED_KEY", "P1", 2, 0, 2),
    ]


def test_source_relation_check(result):
    orders = [
        order(n, store_id=store_id) for n, store_id in enumerate([1, None, 2, 8, 8, 9])
    ]
    source_rows = [
        shop(1, surface_m2="0"),
        shop(2, 1),
        *orders,
        orders[-1],
        order(1, 1, store_id=2),
    ]
    assert result(
        "source_relation_check", *source_rows, where="relation = 'orders.store_id'"
    ) == [
        (0, "orders.store_id", 6, 1, 1, 3, 2),
        (1, "orders.store_id", 1, 0, 0, 0, 0),
    ]


def test_header_line_reconciliation(result):
    source_rows = [
        order(1, net_amount="25"),
        line(1),
        line(1),
        line(2, quantity="0"),
        order(3),
    ]
    source_rows += [order(2, net_amount="10.01"), line(3, order_id=2)]
    assert result("header_line_reconciliation", *source_rows) == [
        (0, 1, 25, 10, 15, 1, 1)
    ]


def test_load_reconciliation(result):
    lines = [
        *[line(1)] * 3,
        line(2, net_amount="-4"),
        line(3, order_id=None),
        line(4, order_id=2),
    ]
    assert result(
        "load_reconciliation", order(1), order(2, order_date="x"), *lines
    ) == [
        (0, "ACCEPTED", 1, 1, 10),
        (0, "HEADER_REJECTED", 1, 1, 10),
        (0, "NO_HEADER", 1, 0, 10),
        (0, "REJECTED", 1, 1, -4),
        (0, "REPEAT", 2, 1, 20),
    ]


def test_reject_summary(result):
    lines = [
        line(1),
        line(2),
        *[line(3, quantity="0")] * 2,
        line(4, quantity="x", unit_price="-1"),
    ]
    assert result("reject_summary", order(1), *lines) == [
        (0, "stg_order_details", "Cantidad<=0", 2, 1, 2, 4, 0.5),
        (0, "stg_order_details", "Precio<0", 1, 0, 2, 4, 0.25),
    ]


def test_unit_rounding(result):
    source_rows = [product(1, unit="KG"), product(2, 1), product(1, 2, unit=None)]
    source_rows += [line(n, n, quantity="0.5") for n in range(3)]
    assert result("unit_rounding_full_catalog", *source_rows) == [
        (0, 0, "KG", HALF, HALF, False),
        (1, 1, "KG", HALF, HALF, False),
        (2, 2, None, HALF, 1, True),
    ]
    assert result("unit_rounding_impact", *source_rows) == [
        (1, True, 1, HALF, 5),
        (2, False, 1, HALF, 5),
    ]


def test_registration_date_fix(result):
    customers = [customer(n, registration_date="2024-01-05") for n in (1, 2)]
    orders = [
        order(1, order_date="2024-01-01", net_amount="x"),
        order(2, order_date="2024-01-04"),
    ]
    orders += [order(3), order(4, customer_id=2)]
    assert result("registration_date_fix", *customers, *orders) == [
        (1, date(2024, 1, 5), JANUARY, 4, 2)
    ]


def test_scd2_merge_counts(result):
    products = [product(1), product(2), product(3, 1), product(4, 1, sku=None)]
    products += [product(1, 1, list_price="10.01"), product(2, 1, list_price="10.02")]
    assert result(
        "scd2_merge_counts", *products, batches=3, where="dimension = 'product'"
    ) == [
        (0, "product", 2, 2, 0, 0, 2, 2),
        (1, "product", 3, 1, 1, 1, 3, 4),
        (2, "product", 0, 0, 0, 0, 3, 4),
    ]


def test_dimension_change_events(result):
    products = [product(1), product(1, 1, unit_cost="x", brand="Otra")]
    products += [product(1, 2, unit_cost="6.0", list_price="10.01", brand=None)]
    assert result("dimension_change_events", *products) == [
        ("product", 1, 2, "brand", "Marca", None, run_date(2), False),
        ("product", 1, 2, "list_price", "10.00", "10.01", run_date(2), True),
    ]


def test_customers_in_force_by_month(result):
    customers = [customer(1), customer(2), customer(3, registration_date=str(FEBRUARY))]
    assert result(
        "customers_in_force_by_month", *customers, customer(1, 3, province="Chaco")
    ) == [
        (date(2024, 1, 31), "Misiones", 2, 0),
        (date(2024, 2, 29), "Chaco", 1, 1),
        (date(2024, 2, 29), "Misiones", 2, 0),
    ]


def test_unknown_member_report(result):
    source_rows = [customer(1), shop(1), product(1), product(2, 1), order(1, 1)]
    source_rows += [
        line(n, 1, product_id=product_id)
        for n, product_id in enumerate([1, 2, None, 8, 9])
    ]
    assert result("unknown_member_report", *source_rows) == [
        (1, "product", "NO_KEY", 2, 2, 20, 0.4),
        (1, "product", "NO_VERSION", 1, 1, 10, 0.2),
        (1, "product", "NULL_ID", 1, 0, 10, 0.2),
    ]


def test_category_fallback_from_files(result):
    files = make_landing_records(
        (1, "products.csv", "product_id,category_id\n1,07\n2,8\n"),
        (2, "products.csv", "product_id,category_id,category_name\n3,7,Propia\n4,7,\n"),
        *(
            (n, "categories.csv", "category_id,category_name\n7,Primera\n7,Otra\n")
            for n in (1, 2)
        ),
    )
    assert result("category_fallback_from_files", files=files) == [
        (1, 1, 1, "Primera", "LOOKUP"),
        (1, 2, 2, "Sin Categoría", "DEFAULT"),
        (2, 1, 3, "Propia", "FILE"),
        (2, 2, 4, "Sin Categoría", "DEFAULT"),
    ]


def test_supplier_relation_check(result):
    files = make_landing_records(
        (1, "products.csv", "product_id,supplier_id\n1,1\n2,\n3,2\n4,2\n5,3\n"),
        (1, "suppliers.csv", "supplier_id\n1\n"),
        (2, "suppliers.csv", "supplier_id\n2\n"),
    )
    assert result("supplier_relation_check", files=files) == [(1, 5, 1, 2, 1)]
