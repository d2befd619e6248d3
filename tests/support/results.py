"""Helpers for collecting results, inspecting query plans and comparing against expected output."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillhouse.frames import literal_frame


def rows(df: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def evaluate(spark, expression: Column, schema: str, inputs: list[tuple]) -> list:
    """Evaluate an expression for each input row, preserving order."""
    return [
        row[0]
        for row in literal_frame(spark, inputs, schema).select(expression).collect()
    ]


def final_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After `collect`, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle exchange in the DataFrame's physical plan."""
    exchange_columns = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            exchange_columns.append(set(node.schema().fieldNames()))
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
    return exchange_columns


def get_compression_codecs(df: DataFrame) -> set[str]:
    """Return the compression codecs of the DataFrame's Parquet input files."""
    return {file.split(".")[-2] for file in df.inputFiles()}


def assert_columns(result_df: DataFrame, query_name: str) -> None:
    """Assert that column names, order and types match the query's schema in docs/columns.md."""
    schema_docs = (Path(__file__).parents[2] / "docs" / "columns.md").read_text("utf-8")
    expected_schema = schema_docs.split(f"\n## {query_name}\n")[1].split("\n## ")[0]
    assert ", ".join(map(" ".join, result_df.dtypes)) == " ".join(
        expected_schema.split()
    )


def assert_scalable(plans: list[str]) -> None:
    """Assert that no plan uses a Cartesian product, nested loop join, Python UDF or RDD scan."""
    forbidden_nodes = (
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
        "ExistingRDD",
    )
    # Skip bare RDD scans, which is how Structured Streaming exposes each micro-batch.
    query_plans = [
        plan
        for plan in plans
        if not re.fullmatch(r"\S* ?Scan ExistingRDD.*", plan.strip())
    ]
    assert not [
        node for node in forbidden_nodes for plan in query_plans if node in plan
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a folder of staging tables and return the result."""
    with duckdb.connect() as conn:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            conn.sql(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return conn.sql(sql).to_arrow_table()


def assert_same_as_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame matches the SQL result, ignoring row and column order.

    Doubles are compared to ten significant digits.
    """
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert _to_multiset(actual) == _to_multiset(expected.select(actual.column_names))


def _to_multiset(table: pa.Table) -> Counter:
    def normalize_value(value):
        return float(f"{value:.10g}") if isinstance(value, float) else value

    return Counter(
        tuple(map(normalize_value, row.values())) for row in table.to_pylist()
    )
