"""Compare each query with its reference SQL, on both sample data and much dirtier data."""

from pathlib import Path

import pytest

from tests.support.results import (
    assert_columns,
    assert_same_as_sql,
    assert_scalable,
    final_plan,
)
from tillhouse.catalog import QUERIES
from tillhouse.plans.statements import has_statement, statement

# These queries have no reference SQL because they are approximate, assign keys in an unspecified
# order or parse their own input. Each has dedicated tests.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_customers",
    "approx_ticket_percentiles",
    "approx_top_products",
    "category_from_name_model",
    "dim_customer_initial",
    "dim_product_initial",
    "dim_store_initial",
    "dimension_surrogate_keys",
    "fact_surrogate_keys",
    "gender_from_name_model",
    "landing_backlog_load",
    "warehouse_invariant_check",
}


def loads_warehouse(name: str) -> bool:
    return (
        ".warehouse." in QUERIES[name].__module__ or name == "stream_incremental_load"
    )


def generate_query_cases():
    for name in filter(has_statement, QUERIES):
        marks = [pytest.mark.slow] if loads_warehouse(name) else []
        yield pytest.param(name, "dirty", marks=marks)
        # The other warehouse queries read the tables that incremental_load writes.
        if not marks or name == "incremental_load":
            yield pytest.param(name, "sf0.01", marks=marks)


@pytest.mark.parametrize(("name", "tables"), list(generate_query_cases()))
def test_query_matches_reference_sql(
    spark, request, dirty_dir, written_plans, name, tables
):
    data_dir = (
        dirty_dir
        if tables == "dirty"
        else str(request.getfixturevalue("samples") / tables)
    )
    result = QUERIES[name](spark, data_dir)
    assert_same_as_sql(result, data_dir, statement(name))
    assert_columns(result, name)
    assert_scalable([*written_plans, final_plan(result)])


@pytest.mark.parametrize(
    "name", sorted(n for n in QUERIES_WITHOUT_SQL if not loads_warehouse(n))
)
def test_columns_and_plans_of_queries_without_sql(
    spark, dirty_dir, written_plans, name
):
    result = QUERIES[name](spark, dirty_dir)
    assert_columns(result, name)
    assert_scalable([*written_plans, final_plan(result)])


def test_docs_list_every_query():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in docs
