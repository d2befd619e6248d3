"""Tests for cleaning and quarantine. All invalid values are synthetic."""

import json
from datetime import date
from decimal import Decimal

from tests.support.deliveries import (
    customer,
    line,
    order,
    product,
    run_ts,
    make_source_row,
    shop,
    make_staging,
)
from tests.support.results import rows
from tillhouse.plans.cleaning import job, quarantine, tables
from tillhouse.sources.entities import CATEGORIES, ORDER_DETAILS, ORDERS


def test_rejected_record_lists_all_failed_rules_in_order(spark):
    staging = make_staging(
        spark,
        line(1, quantity="-1", unit_price="-5", net_amount=None),
        line(2, discount_pct="-3", net_amount="-1"),
        line(3, quantity="0.004"),
        line(4, unit_price="0", net_amount="-0.0", discount_amount="abc"),
        product(5, unit_cost="abc", list_price="-1"),
        shop(6, surface_m2="0", opening_date="ayer"),
        shop(7, opening_date=" "),
        customer(8, birth_date="1990-02-30", registration_date="?"),
        customer(9, birth_date=None, registration_date=""),
        order(10, net_amount="-1", order_date=None),
    )
    assert rows(quarantine.rejected_records(staging), "source_id", "error_reason") == [
        (1, "Cantidad<=0 | Precio<0 | Neto<0"),
        (2, "Descuento<0 | Neto<0"),
        (3, "Cantidad<=0"),
        (5, "Costo<0/Nulo | Precio<0/Nulo"),
        (6, "Superficie<=0/Nula | Fecha inválida"),
        (8, "Fecha inválida"),
        (10, "Monto Neto<0/Nulo | Fecha inválida"),
    ]


def test_rejected_records_are_deduplicated_and_preserve_raw_data(spark):
    invalid_product = product(1, unit_cost=" 12,50", brand=None)
    (reject,) = quarantine.rejected_records(
        make_staging(spark, invalid_product, invalid_product)
    ).collect()
    assert json.loads(reject.raw_data) | {"batch_no": 0} == invalid_product.values
    assert (reject.table_name, reject.rejection_time) == ("stg_products", run_ts(0))


def test_category_lookup_applies_only_to_batches_without_category_names(spark):
    staging = make_staging(
        spark,
        make_source_row(CATEGORIES, 1, 0, category_name="Vieja"),
        product(1, 0, category_name="Propia"),
        product(2, 0, category_name=None),
        make_source_row(CATEGORIES, 1, 1, category_name="Listada"),
        product(3, 1, category_name=None),
        product(4, 2, category_name=None),
    )
    assert rows(tables.products(staging), "product_id", "category_name") == [
        (1, "Propia"),
        (2, "Sin Categoría"),
        (3, "Listada"),
        (4, "Sin Categoría"),
    ]


def test_quantity_rounding_uses_product_units_from_same_batch(spark):
    staging = make_staging(
        spark,
        product(1, 0, unit="Kg", unit_cost="-1"),
        product(2, 1, unit="litro"),
        *(line(batch_no, batch_no, quantity="0.93") for batch_no in (0, 1, 2)),
    )
    unrounded, rounded = Decimal("0.93"), 1
    actual = rows(
        tables.build_clean_order_details(staging), "batch_no", "quantity", "net_amount"
    )
    assert actual == [(0, unrounded, 10), (1, rounded, 10), (2, unrounded, 10)]


def test_deduplication_assigns_orders_and_first_purchase_to_oldest_customer(spark):
    staging = make_staging(
        spark,
        customer(1, customer_name="Ana", birth_date=None),
        customer(
            2,
            customer_name="Ana",
            birth_date="1980-01-01",
            registration_date="2024-01-04",
        ),
        customer(3, customer_name="Ana", birth_date="1980-01-01"),
        customer(4, registration_date=None),
        order(1, customer_id=1, order_date="2024-01-03"),
        order(2, customer_id=3, order_date="2024-01-02", net_amount="-1"),
        order(3, customer_id=4),
        order(4, 1, customer_id=1, order_date="2023-01-01"),
    )
    customers = rows(tables.customers(staging), "customer_id", "registration_date")
    assert customers == [(2, date(2024, 1, 2)), (4, None)]
    orders_df = tables.build_clean_orders(staging, tables.survivor_ids(staging))
    assert rows(orders_df, "order_id", "customer_id") == [(1, 2), (3, 4), (4, 1)]


def test_orphans_are_detected_per_batch(spark):
    staging = make_staging(
        spark,
        *(order(1), line(11, order_id=1)),
        *(order(2), line(21, order_id=2, quantity="0")),
        *(order(3, net_amount="-1"), line(31, order_id=3)),
        line(41, order_id=None),
        line(12, 1, order_id=1),
    )
    orphans_df = quarantine.build_orphan_rejects(
        staging, staging.valid(ORDERS), staging.valid(ORDER_DETAILS)
    )
    assert rows(orphans_df, "identificador", "razon_rechazo") == [
        (2, "orden sin detalle"),
        *((line_id, "detalle sin orden") for line_id in (12, 31, 41)),
    ]


def test_cleaning_overwrites_only_its_own_tables(spark, store):
    store.write("dict_clientes", spark.range(2))
    job.clean(store, make_staging(spark, product(1), product(2, unit_cost="-1")))
    product_dtypes = store.read("clean_products").dtypes
    job.clean(store, make_staging(spark, customer(1)))
    row_counts = {name: store.read(name).count() for name in store.tables}
    assert {name: count for name, count in row_counts.items() if count} == {
        "clean_customers": 1,
        "dict_clientes": 2,
        "lkp_diccionario_nombres": 5,
        "lkp_duplicados": 1,
        "lkp_genero_codigos": 2,
    }
    assert store.read("clean_products").dtypes == product_dtypes
