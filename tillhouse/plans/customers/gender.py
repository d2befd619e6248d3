"""Infer gender from the customer's name, which takes precedence over the often mistyped code."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    lower,
    right,
    struct,
    when,
)

from tillhouse.functions.text import first_word, folded
from tillhouse.operators.joins import lookup
from tillhouse.operators.naive_bayes import predict_leave_one_out
from tillhouse.operators.substrings import with_last_match
from tillhouse.sources.lookups import FEMALE, GENDER_CODES, MALE, NOT_REPORTED

SUFFIX_LENGTHS = (1, 2, 3)


def decode_gender() -> Column:
    """Map the `gender` code to its label, or to null unless it exactly matches a known code."""
    return create_map(*map(lit, chain(*GENDER_CODES.items())))[col("gender")]


def by_any_name(customers: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Infer `gender` from the last dictionary entry that is a substring of the name.

    Also adds the `basis` of the inference, the matching `entry_no`, and `overrides_code`.
    """
    entries = dictionary.select("entry_no", "name_key", "gender")
    lowercased = customers.withColumn("_name", lower("customer_name"))
    matched = with_last_match(
        lowercased, "_name", entries, key="name_key", position="entry_no"
    )
    return _resolve_gender(matched.drop("_name"))


def by_first_name(customers: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Infer `gender` like `by_any_name`, but match only the whole `first_name`, ignoring accents."""
    entries = dictionary.groupBy(folded("name_key").alias("first_name")).agg(
        F.max(struct("entry_no", "gender")).alias("entry")
    )
    return _resolve_gender(lookup(_with_first_name(customers), entries, "first_name"))


def predict_gender(customers: DataFrame) -> DataFrame:
    """Predict gender from the first name and its suffixes, training on other customers' codes."""
    suffixes = (concat(lit("-"), right("first_name", lit(n))) for n in SUFFIX_LENGTHS)
    features = array_compact(array(concat(lit("="), "first_name"), *suffixes))
    examples = _with_first_name(customers).select(
        "customer_id", decode_gender().alias("label"), features.alias("features")
    )
    predicted = col("predicted")
    probability = col("probability")
    p_female = (
        when(predicted == FEMALE, probability)
        .when(predicted == MALE, 1 - probability)
        .otherwise(0.5)
    )
    return predict_leave_one_out(examples, "customer_id", smoothing=1.0).select(
        "customer_id",
        col("label").alias("known_gender"),
        when(p_female >= 0.5, FEMALE).otherwise(MALE).alias("predicted_gender"),
        p_female.alias("p_female"),
    )


def _with_first_name(customers: DataFrame) -> DataFrame:
    return customers.withColumn("first_name", first_word(folded("customer_name")))


def _resolve_gender(matched: DataFrame) -> DataFrame:
    by_name = col("entry.gender")
    by_code = decode_gender()
    basis = (
        when(by_name.isNotNull(), "NAME")
        .when(by_code.isNotNull(), "CODE")
        .otherwise("NONE")
    )
    return matched.withColumns(
        {
            "gender": coalesce(by_name, by_code, lit(NOT_REPORTED)),
            "basis": basis,
            "entry_no": col("entry.entry_no"),
            "overrides_code": (by_name != by_code).eqNullSafe(True),
        }
    ).drop("entry")
