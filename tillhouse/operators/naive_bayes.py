"""Leave-one-out Naive Bayes: each row is predicted by a model that excludes its own label.

The model is a table of counts, so a row can be excluded by subtraction. One pass produces every
row's leave-one-out prediction, whereas MLlib would need a fit per fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    equal_null,
    exp,
    explode,
    inline_outer,
    log,
    log1p,
    size,
    struct,
    when,
)

from tillhouse.operators.joins import lookup, union_all
from tillhouse.storage.scratch import materialize

# Log weights are summed as integer multiples of this unit, so summation order cannot affect ties.
LOG_UNIT = 1e-9

# Every row is scored against every class, so the class totals are sent to all tasks.
MAX_CLASSES = 10_000


def predict_leave_one_out(
    examples: DataFrame, key: str, *, smoothing: float
) -> DataFrame:
    """Predict a low-cardinality `label` from `features`, an array of strings.

    Returns `key`, `label`, the most likely label as `predicted`, and its `probability`. The last
    two are null if no other row has a label. Ties resolve to the lowest label.
    """
    features = array_distinct("features")
    examples = materialize(
        examples.select(
            key, "label", features.alias("features"), size(features).alias("tokens")
        )
    )
    tokens = examples.select(key, "label", explode("features").alias("feature"))
    vocab_size = max(tokens.select("feature").distinct().count(), 1)
    candidate = col("label").alias("candidate")
    row_count = count("*").alias("seen")
    feature_counts = (
        tokens.dropna(subset="label").groupBy("feature", candidate).agg(row_count)
    )
    class_totals = materialize(
        examples.dropna(subset="label")
        .groupBy(candidate)
        .agg(row_count, F.sum("tokens").alias("size"))
    )
    if class_totals.count() > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} classes")

    is_own_class = equal_null("label", "candidate").cast("int")
    other_count = (col("seen") - is_own_class).alias("others")
    smoothed_total = col("size") - is_own_class * col("tokens") + smoothing * vocab_size
    # The baseline score assumes that none of the row's features occur in the class.
    baseline_score = log1p(other_count) + col("tokens") * log(
        smoothing / smoothed_total
    )
    all_classes = class_totals.agg(collect_list(struct("*"))).scalar()
    example_class_pairs = examples.withColumn("all", all_classes).select(
        "*", inline_outer("all")
    )
    matched_tokens = lookup(tokens, feature_counts, "feature", how="inner")
    weights = union_all(
        df.select(
            key, "label", "candidate", other_count, (weight / LOG_UNIT).alias("weight")
        )
        for df, weight in (
            (example_class_pairs, baseline_score),
            (matched_tokens, log1p(other_count / smoothing)),
        )
    )
    # A class with no other examples is absent from this row's model, so its score is null.
    class_score = when(F.max("others") > 0, F.sum(col("weight").cast("bigint")))
    scores = (
        weights.groupBy(key, "label", "candidate")
        .agg(class_score.alias("score"))
        .withColumn(
            "behind", F.max("score").over(Window.partitionBy(key)) - col("score")
        )
    )
    return scores.groupBy(key, "label").agg(
        F.min(when(col("behind") == 0, col("candidate"))).alias("predicted"),
        (1 / F.sum(exp(col("behind") * -LOG_UNIT))).alias("probability"),
    )
