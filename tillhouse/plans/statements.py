"""Load the `.sql` files next to the queries, which define expected test results in DuckDB SQL.

A file may select from the staged tables and from any other `.sql` file by name. `$number`, `$date`
and `$id` are placeholders for the regexes that extract those values from raw text. The comment
`-- a stands in for b.` replaces references to `b` with `a` in the file's upstream statements.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path
from string import Template

_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SUBSTITUTION_PATTERN = re.compile(r"^-- (\w+) stands in for (\w+)\.$", re.MULTILINE)
_TYPE_REGEXES = {
    "number": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "date": r"([1-9]\d\d\d|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d",
    "id": r"[+-]?\d+",
}
_SQL_TYPE_PATTERNS = {
    name: f"'^[[:space:]]*({regex})[[:space:]]*$'"
    for name, regex in _TYPE_REGEXES.items()
}


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parents[1].rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _files()


def statement(name: str) -> str:
    """Return the statement in `<name>.sql`, with its dependencies included as CTEs."""
    return prepend_source_ctes(f"SELECT * FROM {name}")


def prepend_source_ctes(query: str) -> str:
    """Prepend the statements that `query` depends on as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str, substitutions: dict[str, str]) -> None:
        for name in _SOURCE_TABLE_PATTERN.findall(sql):
            if has_statement(name) and name not in ctes:
                body = Template(_files()[name].read_text("utf-8")).safe_substitute(
                    _SQL_TYPE_PATTERNS
                )
                for replacement, original in (
                    () if name in substitutions else substitutions.items()
                ):
                    body = re.sub(rf"\b{original}\b", replacement, body)
                collect_ctes(
                    body, substitutions | dict(_SUBSTITUTION_PATTERN.findall(body))
                )
                ctes[name] = f"{name} AS (\n{body})"

    collect_ctes(query, {})
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query}\n)"
