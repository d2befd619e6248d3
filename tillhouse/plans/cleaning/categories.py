"""Category prediction for uncategorized products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    get,
    lit,
    regexp_extract_all,
)

from tillhouse.functions.text import folded, normalized
from tillhouse.operators.joins import lookup
from tillhouse.operators.naive_bayes import predict_leave_one_out

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def predict_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Predict each product's category from its name, brand and unit, training on other products."""
    labels = categories.selectExpr("category_id", "category_id AS label").distinct()
    words = regexp_extract_all(folded("product_name"), lit(_WORD_PATTERN), 0)
    # The first word usually identifies the product type, so it is also a separate feature.
    features_by_prefix = {
        "first": get("words", 0),
        "brand": normalized("brand"),
        "unit": normalized("unit"),
    }
    extra_features = array(
        *(
            concat(lit(f"{prefix}:"), text)
            for prefix, text in features_by_prefix.items()
        )
    )
    examples = (
        lookup(products.fillna(""), labels, "category_id")
        .withColumn("words", words)
        .select(
            "product_id",
            "label",
            array_compact(concat("words", extra_features)).alias("features"),
        )
    )
    return predict_leave_one_out(examples, "product_id", smoothing=0.2).toDF(
        "product_id", "known_category_id", "predicted_category_id", "confidence"
    )
