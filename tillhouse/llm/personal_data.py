"""Personal data (PII) detection with weak supervision, using only built-in Spark functions.

Regex patterns generate candidate spans, and deterministic rules label them where possible. Labelers
vote on all candidates. Expectation-maximisation estimates each labeler's accuracy per kind from the
corpus-wide vote counts, and a classifier fitted to the resulting labels scores the candidates that
no rule labelled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    get,
    inline,
    isnull,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm import personal_data_labelers as labelers
from tillhouse.llm.documents import (
    document_key,
    materialize_and_clean_shuffle,
    sanitize_text,
    join_document_results,
)
from tillhouse.llm.personal_data_labelers import KINDS, CANDIDATE_PATTERNS
from tillhouse.llm.weak_supervision import estimate_accuracies, fit_classifier

CONTEXT_CHARS = 40


class SpanModel(NamedTuple):
    """Estimated labeler accuracies and classifier feature weights, keyed by kind."""

    accuracies: dict[str, dict[str, float]]
    weights: dict[str, dict[str, float]]


def find_personal_data(
    docs: DataFrame, *, min_probability: float = 0.8, min_supporters: int = 2
) -> DataFrame:
    """Add `spans`, an array of structs with `kind`, `start`, `end`, `by_rule` and `probability`.

    Offsets are in code points and `end` is exclusive. Spans are sorted in `KINDS` order, then by
    `start`. Rule-based spans (`by_rule`) depend only on their own text: email addresses, IPv4
    addresses, 16 to 19 digits that pass the Luhn check, and 8 to 15 digits after a plus sign. Other
    spans are included if they score at least `min_probability`, get positive votes from at least
    `min_supporters` labelers, and do not overlap a rule-based span.

    Null and empty texts have no spans. Rows with a shared or null id each get the spans of their
    own text. Duplicate rows all get the same spans and count once in training.
    """
    candidates = materialize_and_clean_shuffle(candidate_spans(docs))
    scored = candidates.withColumn(
        "probability", _probability(train_span_model(candidates))
    )
    n_positive_votes = size(F.filter(array("votes.*"), lambda vote: vote > 0))
    meets_thresholds = (col("probability") >= min_probability) & (
        n_positive_votes >= min_supporters
    )
    accepted = scored.filter(coalesce("truth", meets_thresholds)).withColumn(
        "by_rule", ~isnull("truth")
    )

    kind_order = array_position(lit(list(KINDS)), col("kind")).alias("order")
    span = struct(kind_order, "kind", "start", "end", "by_rule", "probability")
    sorted_spans = transform(
        sort_array(collect_list(span)), lambda x: x.dropFields("order")
    )
    spans = _drop_overlapping_spans(accepted).groupBy("doc").agg(sorted_spans)
    return join_document_results(
        docs,
        spans,
        lambda doc_spans: struct(coalesce(doc_spans, array()).alias("spans")),
    )


def candidate_spans(docs: DataFrame) -> DataFrame:
    """Return one row per candidate with `doc`, `kind`, `start`, `end`, `truth`, `votes`, `traits`.

    `truth` is the rule-based label, if any. Spark's regex functions return matches and the gaps
    between them, but no offsets. Offsets are computed as a running total of their lengths, which
    costs one small row per match regardless of text length.
    """
    hint_cols = {
        spec.hint: f"hint_{number}" for number, spec in enumerate(CANDIDATE_PATTERNS)
    }
    texts = docs.select(
        document_key().alias("doc"), sanitize_text().alias("text")
    ).withColumns({name: col("text").rlike(hint) for hint, name in hint_cols.items()})
    match_cols, gap_cols = {}, {}
    for number, (_, pattern, hint, _) in enumerate(CANDIDATE_PATTERNS):
        matches = regexp_extract_all("text", lit(pattern), 0)
        match_cols[f"found_{number}"] = when(col(hint_cols[hint]), matches).otherwise(
            array()
        )
        gap_cols[f"gaps_{number}"] = when(
            size(f"found_{number}") > 0, split("text", pattern)
        )
    all_matches = concat(*map(_matches, range(len(CANDIDATE_PATTERNS))))
    candidates = (
        texts.withColumns(match_cols)
        .withColumns(gap_cols)
        .select("doc", inline(all_matches))
    )

    kind, value, before, after = map(col, ("kind", "value", "before", "after"))
    end = F.sum("advance").over(
        Window.partitionBy("doc", "proposer").orderBy("match_no")
    )
    rule_labels = (
        when(col("proposer") == i, spec.rule(value))
        for i, spec in enumerate(CANDIDATE_PATTERNS)
    )
    return candidates.distinct().select(
        "doc",
        "kind",
        (end - length(value)).alias("start"),
        end.alias("end"),
        coalesce(*rule_labels).alias("truth"),
        _named_struct(labelers.votes(kind, value, before, after)).alias("votes"),
        _named_struct(labelers.traits(value, before, after)).alias("traits"),
    )


def train_span_model(candidates: DataFrame) -> SpanModel:
    """Train on all `candidate_spans` rows. Kinds with no candidates keep the prior labeler accuracy.

    Only the count of each combination of votes and traits is collected to the driver. With five of
    each, there are fewer than 25,000 combinations per kind.
    """
    labeler_names, trait_names = (
        candidates.schema[name].dataType.names for name in ("votes", "traits")
    )
    combination_counts = (
        candidates.groupBy("kind", "truth", "votes", "traits").count().collect()
    )
    model = SpanModel({}, {})
    for kind in KINDS:
        kind_rows = [row for row in combination_counts if row.kind == kind]
        inputs = np.array([row.votes + row.traits for row in kind_rows]).reshape(
            -1, len(labeler_names + trait_names)
        )
        rule_labels, counts = (
            np.array([row[name] for row in kind_rows], float)
            for name in ("truth", "count")
        )
        accuracies = estimate_accuracies(
            inputs[:, : len(labeler_names)], rule_labels, counts
        )
        weights = fit_classifier(inputs, rule_labels, counts, accuracies)
        feature_cols = [
            *(f"votes.{name}" for name in labeler_names),
            *(f"traits.{name}" for name in trait_names),
        ]
        model.accuracies[kind] = dict(
            zip(labeler_names, accuracies.tolist(), strict=True)
        )
        model.weights[kind] = dict(
            zip(feature_cols, weights.round(6).tolist(), strict=True)
        )
    return model


def _matches(number: int) -> Column:
    def build_match_struct(value: Column, match_no: Column) -> Column:
        gap_before, gap_after = (
            get(f"gaps_{number}", match_no + offset) for offset in (0, 1)
        )
        fields = {
            "proposer": lit(number),
            "kind": lit(CANDIDATE_PATTERNS[number].kind),
            "match_no": match_no,
            "advance": length(gap_before) + length(value),
            "value": value,
            "before": right(gap_before, lit(CONTEXT_CHARS)),
            "after": left(gap_after, lit(CONTEXT_CHARS)),
        }
        return _named_struct(fields)

    return transform(f"found_{number}", build_match_struct)


def _named_struct(fields: dict[str, Column]) -> Column:
    return struct(*(column.alias(name) for name, column in fields.items()))


def _probability(model: SpanModel) -> Column:
    logits = (
        when(
            col("kind") == kind,
            sum(col(name) * weight for name, weight in weights.items()),
        )
        for kind, weights in model.weights.items()
    )
    return coalesce(col("truth").cast("double"), 1 / (1 + exp(-coalesce(*logits))))


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Drop classifier-predicted spans that overlap a rule-based span."""
    doc_window = Window.partitionBy("doc")
    by_rule = col("by_rule")
    prev_rule_end = F.max(when(by_rule, col("end"))).over(doc_window.orderBy("start"))
    next_rule_start = F.min(when(by_rule, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = (
        (prev_rule_end > col("start")) | (next_rule_start < col("end"))
    ).eqNullSafe(True)
    return spans.withColumn("overlaps", overlaps).filter(by_rule | ~col("overlaps"))
