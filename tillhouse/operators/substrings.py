"""Substring matching of dictionary entries against a text column."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    explode,
    from_json,
    get,
    length,
    lit,
    max_by,
    sequence,
    struct,
    substr,
    transform,
)
from pyspark.sql.types import ArrayType

from tillhouse.operators.joins import lookup

MAX_INLINE_ENTRIES = 1000


def with_last_match(
    rows: DataFrame, text: str, dictionary: DataFrame, *, key: str, position: str
) -> DataFrame:
    """Add `entry`, the dictionary row with the highest `position` whose `key` occurs in `text`.

    A small dictionary is inlined in the query plan to avoid a shuffle. A larger one is joined to
    the substrings of the distinct text values.
    """
    entries = dictionary.orderBy(desc(position)).limit(MAX_INLINE_ENTRIES + 1).collect()
    if len(entries) > MAX_INLINE_ENTRIES:
        return _match_by_substring_join(rows, text, dictionary, key, position)
    entries_json = json.dumps([entry.asDict() for entry in entries])
    inline_entries = from_json(lit(entries_json), ArrayType(dictionary.schema))
    # Wrap the text in an array so it is evaluated once per row instead of once per entry.
    matches = transform(
        array(text),
        lambda value: F.filter(
            inline_entries, lambda entry: value.contains(entry[key])
        ),
    )
    return rows.withColumn("entry", get(matches[0], 0))


def _match_by_substring_join(
    rows: DataFrame, text: str, dictionary: DataFrame, key: str, position: str
) -> DataFrame:
    (key_lengths,) = dictionary.agg(collect_set(length(key))).first()
    last_start = length(text) - col("_length") + 1
    substrings = (
        rows.select(text)
        .distinct()
        .withColumn("_length", explode(lit(key_lengths)))
        .filter(last_start >= 1)
        .withColumn("_start", explode(sequence(lit(1), last_start)))
        .select(text, substr(text, "_start", "_length").alias("_piece"))
    )
    entries = dictionary.groupBy(col(key).alias("_piece")).agg(
        max_by(struct(*dictionary.columns), position).alias("entry")
    )
    last_matches = (
        lookup(substrings, entries, "_piece", how="inner")
        .groupBy(text)
        .agg(max_by("entry", col("entry")[position]).alias("entry"))
    )
    return lookup(rows, last_matches, text)
