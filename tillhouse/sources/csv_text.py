"""Parse CSV files stored as one string value each into records, entirely within the JVM.

Spark's `from_csv` parses a single record by position and cannot report a malformed file. Here each
file stays in one row until it is validated, so many small files need neither a shuffle nor a Python
UDF. Files too large for a row should be read from a folder; see `csv_folder`.

Commas separate fields, and LF, CRLF or the end of the text ends a record. A field that starts with
a quote may contain commas and line breaks, with `""` as an escaped quote. Any other quote is
treated as a literal character.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    element_at,
    exists,
    explode,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

from tillhouse.sources.entities import Entity

NO_CONTENT = "no content"
NO_HEADER = "no header"
UNCLOSED_QUOTE = "a quote is left open"
EXTRA_FIELDS = "a record has more fields than the header"

# All quantifiers are possessive, so matching takes linear time with no stack growth on any input.
_QUOTED = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
FIELD = rf'(?:"{_QUOTED}"|(?!")){_UNQUOTED}'
RECORD = rf"{FIELD}(?:,{FIELD})*+"

# Skip the line breaks after the previous record and match the next one. On an unclosed quote, the
# second branch consumes the remaining text with an empty capture, which no valid record produces.
_NEXT_RECORD = (
    rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)(?:({RECORD})(?:\r?\n|\z)|(?s:.*+))"
)
_NEXT_FIELD = rf"\G,({FIELD})"
_QUOTED_FIELD = rf'\A"({_QUOTED})"(?s:(.*+))'


def parse_files(files: DataFrame) -> DataFrame:
    """Replace each file's `content` with its `header`, `records` and any parse error in `problem`.

    A malformed file has an empty `records` array.
    """
    data_records = F.slice("_lines", 2, size("_lines"))
    return (
        files.withColumn("_lines", evaluate_once(_parse_records()))
        .withColumn("problem", evaluate_once(_detect_parse_error()))
        .withColumns(
            {
                "header": get("_lines", 0),
                "records": when(isnull("problem"), data_records).otherwise(array()),
            }
        )
        .drop("content", "_lines")
    )


def extract_entity_records(
    parsed_files: DataFrame, entity: Entity, *passthrough: str
) -> DataFrame:
    """Return one row per record with `passthrough`, `record_no` and the entity columns as strings.

    Columns are matched by header name. Empty fields, missing columns and trailing fields missing
    from a short record are null.
    """
    return (
        parsed_files.withColumn("_places", evaluate_once(places_in_header(entity)))
        .select(
            *passthrough, "_places", posexplode("records").alias("_index", "_fields")
        )
        .select(
            *passthrough,
            (col("_index") + 1).alias("record_no"),
            *_build_entity_columns(entity),
        )
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a one-row generator so the optimizer doesn't inline it into filters."""
    return explode(array(expr))


@cache
def _parse_records() -> Column:
    """Parse each record of `content` into an array of fields, or null on an unclosed quote."""
    records = regexp_extract_all("content", lit(_NEXT_RECORD), 1)
    return transform(records, lambda record: when(record != "", _parse_fields(record)))


def _parse_fields(record: Column) -> Column:
    fields = extract_raw_fields(record)
    return when(record.contains('"'), transform(fields, unquoted)).otherwise(fields)


def extract_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. The record must have no unclosed quote."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(_NEXT_FIELD), 1)
    return when(record.contains('"'), raw_fields).otherwise(split(record, ","))


def unquoted(field: Column) -> Column:
    """Unquote a quoted field and unescape its doubled quotes; return other fields unchanged."""
    quoted_text, suffix = (
        regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
    )
    unescaped = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unescaped).otherwise(field)


@cache
def _detect_parse_error() -> Column:
    lines = col("_lines")
    return (
        when(lines.isNull(), NO_CONTENT)
        .when(size(lines) == 0, NO_HEADER)
        .when(element_at(lines, -1).isNull(), UNCLOSED_QUOTE)
        .when(exists(lines, lambda line: size(line) > size(lines[0])), EXTRA_FIELDS)
    )


@cache
def places_in_header(entity: Entity) -> Column:
    """Return each entity column's first zero-based index in the `header` array, or -1 if absent."""
    return array(
        *((array_position("header", name) - 1).cast("int") for name in entity.columns)
    )


@cache
def _build_entity_columns(entity: Entity) -> list[Column]:
    return [
        nullif(get("_fields", get("_places", i)), lit("")).alias(name)
        for i, name in enumerate(entity.columns)
    ]
