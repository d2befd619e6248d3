from tests.support.results import rows
from tillhouse.frames import literal_frame
from tillhouse.operators.constraints import (
    TableConstraints,
    check,
    required_text,
    count_violations,
)

SALES = TableConstraints(
    "sales",
    "id",
    [*required_text("code", 3), check("amount", lambda amount: amount > 0)],
    [("day", "days")],
)


def collect_violations(spark, sales):
    tables = {
        "sales": literal_frame(
            spark, sales, "id int, day int, code string, amount int"
        ),
        "days": literal_frame(spark, [(1,), (1,), (None,)], "day int"),
    }
    return rows(
        count_violations(SALES, tables.get),
        "column_name",
        "rule",
        "rows_checked",
        "violations",
    )


def test_counts_all_violating_rows(spark):
    sales = [
        (1, 1, "añú", 1),
        (2, 9, "long", 0),
        (2, None, None, None),
        (None, 1, "", 5),
    ]
    assert collect_violations(spark, sales) == [
        ("amount", "CHECK", 4, 2),
        ("code", "LENGTH", 4, 1),
        ("code", "NOT_NULL", 4, 1),
        ("day", "FOREIGN_KEY", 4, 2),
        ("id", "PRIMARY_KEY", 4, 3),
    ]


def test_empty_table_reports_all_rules(spark):
    assert [row[2:] for row in collect_violations(spark, [])] == [(0, 0)] * 5
