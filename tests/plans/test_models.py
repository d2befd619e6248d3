"""Tests for the name classifiers. Accuracy is held-out: each labelled row is predicted without its own label."""

from collections import Counter

import pytest

from tests.support.deliveries import customer, product, make_source_row, write_tables
from tests.support.results import rows
from tillhouse.plans.cleaning.queries import category_from_name_model
from tillhouse.plans.customers.queries import gender_from_name_model
from tillhouse.sources.entities import CATEGORIES


@pytest.mark.parametrize(
    ("model", "scale", "margin"),
    [
        (gender_from_name_model, "sf0.01", 0.15),
        (gender_from_name_model, "sf0.1", 0.25),
        (category_from_name_model, "sf0.01", 0.15),
        (category_from_name_model, "sf0.1", 0.5),
    ],
)
def test_model_outperforms_majority_class_baseline(
    spark, samples, model, scale, margin
):
    predictions = rows(model(spark, str(samples / scale)))
    label_counts = Counter(label for _, label, _, _ in predictions if label is not None)
    correct_count = sum(label == predicted for _, label, predicted, _ in predictions)
    assert (correct_count - max(label_counts.values())) / label_counts.total() > margin
    assert all(0 <= probability <= 1 for *_, probability in predictions)


def test_gender_of_unseen_name_is_predicted_from_suffix(spark, tmp_path):
    gender_by_name = {
        "Ana": "F",
        "Luisa": "F",
        "Marta": "F",
        "Hugo": "M",
        "Pablo": "M",
        "Mario": "M",
    }
    people = [
        *gender_by_name.items(),
        ("ZULEMA Gil", None),
        ("Tito", "m"),
        (None, None),
    ]
    customers = [
        customer(i, customer_name=name, gender=code)
        for i, (name, code) in enumerate(people)
    ]
    *_, zulema, tito, null_name_row = rows(
        gender_from_name_model(spark, write_tables(tmp_path, customers))
    )
    assert (zulema[1:3], tito[1:3]) == ((None, "Femenino"), (None, "Masculino"))
    assert null_name_row[3] == pytest.approx(0.5)


def test_missing_category_is_predicted_from_similar_product_names(spark, tmp_path):
    labelled = [
        ("Queso duro", 1),
        ("Queso azul", 1),
        ("Vino tinto", 2),
        ("Vino blanco", 2),
    ]
    catalog = [*labelled, ("VINO rosado", 99), ("queso", None)]
    products = [
        product(i, product_name=name, category_id=c)
        for i, (name, c) in enumerate(catalog)
    ]
    data_dir = write_tables(
        tmp_path,
        [*products, make_source_row(CATEGORIES, 1), make_source_row(CATEGORIES, 2)],
    )
    predictions = rows(category_from_name_model(spark, data_dir))
    assert [row[1:3] for row in predictions] == [
        (1, 1),
        (1, 1),
        (2, 2),
        (2, 2),
        (None, 2),
        (None, 1),
    ]


def test_models_return_defaults_without_training_labels(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, [customer(1, gender=None), product(1, product_name=None)]
    )
    assert rows(gender_from_name_model(spark, data_dir)) == [(1, None, "Femenino", 0.5)]
    assert rows(category_from_name_model(spark, data_dir)) == [(1, None, None, None)]
