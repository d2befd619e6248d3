"""Compare approximate aggregates with exact results on the largest sample and on dirty data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

import pytest

from tests.support.deliveries import line, order, write_tables
from tests.support.results import rows, run_sql
from tillhouse.plans.sales import estimates
from tillhouse.plans.statements import prepend_source_ctes


@pytest.fixture(params=["sf0.1", "dirty"])
def data_dir(request, samples, dirty_dir):
    return dirty_dir if request.param == "dirty" else str(samples / request.param)


def query_exact_rows(data_dir, sql):
    return sorted(
        tuple(row.values())
        for row in run_sql(data_dir, prepend_source_ctes(sql)).to_pylist()
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_rows = query_exact_rows(
        data_dir,
        """SELECT date_trunc('month', order_date)::date AS month_start, scope,
                  if(scope = 'STORE', coalesce(store_id, -1), -1) AS store,
                  count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS tickets
           FROM (SELECT *, unnest(['STORE', 'CHAIN']) AS scope FROM typed_orders)
           WHERE error_reason = '' GROUP BY ALL""",
    )
    approx_rows = rows(estimates.approx_distinct_customers(spark, data_dir))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.1, abs=3)


def test_approx_distinct_counts_above_sketch_size_ignore_duplicates(spark, tmp_path):
    orders = [order(i, customer_id=i // 2, store_id=i % 3) for i in range(60_000)]
    baseline = rows(
        estimates.approx_distinct_customers(spark, write_tables(tmp_path / "a", orders))
    )
    duplicates_dir = write_tables(tmp_path / "b", orders[::-1] + orders[::7])
    assert rows(estimates.approx_distinct_customers(spark, duplicates_dir)) == baseline
    exact_counts = [30_000, 60_000] + [20_000] * 6
    approx_counts = [count for row in baseline for count in row[3:]]
    assert (
        mean(
            abs(approx / exact - 1)
            for approx, exact in zip(approx_counts, exact_counts, strict=True)
        )
        < 0.03
    )


def test_approx_percentile_rank_error_is_within_one_percent(spark, data_dir):
    groups = query_exact_rows(
        data_dir,
        """SELECT coalesce(store_id, -1) AS store, year(order_date) AS order_year,
                  list(net_amount ORDER BY net_amount) AS amounts
           FROM current_tickets GROUP BY ALL""",
    )
    approx_rows = rows(estimates.approx_ticket_percentiles(spark, data_dir))
    for (*group_key, amounts), row in zip(groups, approx_rows, strict=True):
        assert row[:3] == (*group_key, len(amounts))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in amounts
            assert (
                bisect_left(amounts, estimate) <= (quantile + 0.01) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, estimate) >= (quantile - 0.01) * len(amounts) - 1
            )


def assert_top_products(spark, data_dir):
    exact_by_batch = defaultdict(dict)
    approx_by_batch = defaultdict(list)
    for batch_no, product_id, count in query_exact_rows(
        data_dir,
        """SELECT batch_no, product_id, sum(copies)::bigint AS line_count FROM typed_lines
           WHERE error_reason = '' AND product_id IS NOT NULL GROUP BY ALL""",
    ):
        exact_by_batch[batch_no][product_id] = count
    for batch_no, *row in rows(estimates.approx_top_products(spark, data_dir)):
        approx_by_batch[batch_no].append(row)

    assert approx_by_batch.keys() == exact_by_batch.keys()
    for batch_no, exact_counts in exact_by_batch.items():
        ranks, top_ids, approx_counts, batch_sizes = zip(*approx_by_batch[batch_no])
        tolerance = 0.0005 * sum(exact_counts.values())
        assert set(batch_sizes) == {sum(exact_counts.values())}
        assert list(ranks) == list(range(1, min(20, len(exact_counts)) + 1))
        sort_keys = [
            (-count, product_id) for count, product_id in zip(approx_counts, top_ids)
        ]
        assert sort_keys == sorted(set(sort_keys))
        assert approx_counts == pytest.approx(
            [exact_counts[key] for key in top_ids], abs=tolerance
        )
        excluded_counts = [
            count for key, count in exact_counts.items() if key not in top_ids
        ]
        assert (
            max(excluded_counts, default=0)
            <= min(exact_counts[key] for key in top_ids) + 2 * tolerance
        )


def test_approx_top_products_are_within_tolerance(spark, data_dir):
    assert_top_products(spark, data_dir)


def test_approx_top_products_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    uniform_lines = [line(i, 0, product_id=i) for i in range(40_000)]
    skewed_lines = [
        line(i, 1, product_id=i % 30 if i % 7 == 0 else i) for i in range(40_000)
    ]
    assert_top_products(spark, write_tables(tmp_path, uniform_lines + skewed_lines))
