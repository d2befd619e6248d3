import re
from decimal import Decimal

import pytest

from tests.support.deliveries import (
    customer,
    line,
    order,
    product,
    run_date,
    run_ts,
    shop,
    make_staging,
)
from tests.support.results import assert_same_as_sql, final_plan, rows
from tillhouse import Staging
from tillhouse.frames import literal_frame
from tillhouse.plans.dimensions.model import DIMENSIONS
from tillhouse.plans.facts import absence, changes, line_ledger, queries, replay
from tillhouse.plans.statements import statement, prepend_source_ctes


def test_sale_uses_version_effective_on_order_date_as_of_load_time(spark):
    def make_sale(order_id, batch_no, order_date):
        return order(order_id, batch_no, order_date=str(order_date)), line(
            order_id, batch_no, order_id=order_id
        )

    staging = make_staging(
        spark,
        customer(1, 0),
        customer(1, 2, city="Oberá"),
        shop(1, opening_date="2024-01-01"),
        product(1, 2),
        *make_sale(1, 0, "2023-06-01"),
        *make_sale(2, 1, "2019-06-01"),
        *make_sale(3, 1, run_date(3)),
        *make_sale(4, 2, run_date(1)),
        *make_sale(5, 2, run_date(2)),
    )
    sales_df = replay.build_incoming_sales(
        staging, replay.materialize_master_data(staging)
    )
    assert rows(
        sales_df, "nro_ticket", "cliente_version", "sucursal_version", "id_producto_bk"
    ) == [
        (1, 1, 1, "N/A"),
        (2, 0, 0, "N/A"),
        (3, 1, 1, "N/A"),
        (4, 1, 1, "N/A"),
        (5, 2, 1, "P1"),
    ]


@pytest.fixture(scope="module")
def classified(spark):
    """Classify one ticket's lines across four batches. Product 3 appears twice in the initial batch."""
    source_rows = [
        customer(1),
        shop(1),
        *map(product, (1, 2, 3)),
        *(order(1, n) for n in range(4)),
    ]
    lines_by_batch = [
        (0, [(1, "10"), (3, "10"), (3, "10")]),
        (1, [(1, "10.0"), (2, "20"), (3, "30")]),
        (2, [(1, "11"), (2, "21"), (2, "22")]),
        (3, [(1, "12"), (2, "20")]),
    ]
    source_rows += [
        line(
            10 * batch_no + index,
            batch_no,
            product_id=product_id,
            net_amount=net_amount,
        )
        for batch_no, items in lines_by_batch
        for index, (product_id, net_amount) in enumerate(items)
    ]
    return replay.classify_all_batches(make_staging(spark, *source_rows))


def test_each_batch_is_classified_against_fact_state_after_prior_batches(classified):
    assert rows(
        classified.filter("batch_no > 0"), "order_detail_id", "action", "neto_anterior"
    ) == [
        (10, "UNCHANGED", 10),
        (11, "NEW_LINE", None),
        (12, "AMBIGUOUS", None),
        (20, "UPDATE", 10),
        (21, "AMBIGUOUS", None),
        (22, "AMBIGUOUS", None),
        (30, "UPDATE", 11),
        (31, "UNCHANGED", 20),
    ]


def test_apply_updates_keeps_latest_values(classified):
    assert rows(
        changes.apply_updates(classified),
        "order_detail_id",
        "monto_neto",
        "last_updated",
    ) == [
        (0, Decimal(12), run_ts(3)),
        (1, Decimal(10), run_ts(0)),
        (2, Decimal(10), run_ts(0)),
        (11, Decimal(20), run_ts(1)),
    ]


def test_business_keys_match_across_dimension_versions(spark):
    staging = make_staging(
        spark,
        *(customer(1, 0), order(1, 0), line(1, 0)),
        *(
            customer(1, 1, city="Oberá"),
            order(1, 1, order_date=str(run_date(1))),
            line(1, 1),
        ),
    )
    sales_df = replay.materialize_all_sales(staging)
    business_keys = [dimension.business_key for dimension in DIMENSIONS]
    for match_key, action in (
        (replay.VERSION_KEY, "NEW_LINE"),
        (business_keys, "UNCHANGED"),
    ):
        assert rows(
            changes.classify(sales_df, match_key).filter("batch_no = 1"), "action"
        ) == [(action,)]


def test_absent_ticket_search_expands_range_until_limit_is_reached(spark):
    stored_tickets = [-(2**63), *range(8), *(10**power for power in range(5, 19))]
    source_rows = [(ticket, changes.STORED_BATCH) for ticket in stored_tickets] + [
        (ticket, 1) for ticket in range(6)
    ]
    tickets_df = literal_frame(spark, source_rows, "nro_ticket bigint, batch_no bigint")
    absent_df = absence.find_lowest_absent(
        tickets_df, [1], [min(stored_tickets), max(stored_tickets)]
    )
    expected = [ticket for ticket in stored_tickets if ticket not in range(6)][:10]
    assert rows(absent_df) == [(1, ticket) for ticket in expected]


def test_absent_ticket_limit_is_applied_before_shuffle(spark):
    tickets_df = spark.range(100).selectExpr(
        "id AS nro_ticket", "array(id % 2) AS delivered_in"
    )
    plan = final_plan(absence.select_lowest_absent(tickets_df, [1]))
    assert re.search(r"WindowGroupLimit \[delivered_in.*Partial", plan)


def test_incremental_line_upserts_match_sql_and_are_idempotent(spark, dirty_dir, store):
    staging = Staging.from_folder(spark, dirty_dir)
    for last_batch in (1, 2, 3, 5, 5):
        line_ledger.upsert_lines(store, staging.between(0, last_batch))
    ledger_df = store.read(line_ledger.LINE_LEDGER_TABLE)
    assert_same_as_sql(ledger_df, dirty_dir, statement("cdc_upsert_by_line_id"))


def test_fact_surrogate_keys_are_contiguous_within_batch_range(spark, dirty_dir):
    keys_df = queries.fact_surrogate_keys(spark, dirty_dir)
    ranges_sql = """
        SELECT *, rank() OVER (ORDER BY batch_no) AS first_sk,
               count(*) OVER (ORDER BY batch_no) AS last_sk
        FROM (SELECT order_detail_id, min(batch_no) AS batch_no FROM line_deliveries GROUP BY 1)"""
    assert_same_as_sql(
        keys_df.drop("sk_venta"), dirty_dir, prepend_source_ctes(ranges_sql)
    )
    actual = rows(keys_df, "sk_venta", "first_sk", "last_sk")
    assert [key for key, *_ in actual] == list(range(1, len(actual) + 1))
    assert all(first_sk <= key <= last_sk for key, first_sk, last_sk in actual)
