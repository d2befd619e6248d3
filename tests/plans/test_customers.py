"""Tests for gender inference and identity resolution. All customers are synthetic."""

from tests.support.deliveries import customer, make_staging, write_tables
from tests.support.results import rows
from tillhouse.plans.customers import gender, queries
from tillhouse.sources.entities import CUSTOMERS

PEOPLE = [
    customer(1, customer_name="JUAN Gil", gender="F"),
    customer(2, customer_name="Mariano Gil", gender="M"),
    customer(3, customer_name=" Sofía Gil", gender="M"),
    customer(4, customer_name="Juan Paz", gender=None),
    customer(5, customer_name=None, gender="f"),
]


def collect_inferred_genders(spark, infer_gender):
    staging = make_staging(spark, *PEOPLE)
    inferred_df = infer_gender(staging.raw(CUSTOMERS), staging.name_dictionary)
    return rows(inferred_df, "customer_id", "gender", "basis")


def test_match_on_any_name_part_overrides_gender_code(spark):
    assert collect_inferred_genders(spark, gender.by_any_name) == [
        (1, "Masculino", "NAME"),
        (2, "Femenino", "NAME"),
        (3, "Masculino", "CODE"),
        (4, "Femenino", "NAME"),
        (5, "No Informado", "NONE"),
    ]


def test_first_name_match_ignores_surnames_and_accents(spark):
    assert collect_inferred_genders(spark, gender.by_first_name) == [
        (1, "Masculino", "NAME"),
        (2, "Masculino", "NAME"),
        (3, "Femenino", "NAME"),
        (4, "Masculino", "NAME"),
        (5, "No Informado", "NONE"),
    ]


def test_merges_resolve_transitively_across_batches_unless_reverted(spark, tmp_path):
    def make_duplicates(batch_no, *ids):
        return [customer(i, batch_no, customer_name="Ana") for i in ids]

    source_rows = [
        *make_duplicates(0, 3, 4, 5),
        *make_duplicates(1, 2, 3),
        *make_duplicates(2, 1, 2),
        *make_duplicates(3, 5),
    ]
    survivor_map_df = queries.survivor_map_carried(
        spark, write_tables(tmp_path, source_rows)
    )
    assert rows(survivor_map_df, "customer_id", "final_id", "hops") == [
        (1, 1, 0),
        (2, 1, 1),
        (3, 1, 2),
        (4, 1, 3),
        (5, 5, 0),
    ]


def test_city_change_links_two_identity_groups(spark, tmp_path):
    source_rows = [
        customer(1, customer_name="José  Gil", city="Oberá"),
        customer(2, customer_name="jose gil", city="OBERA "),
        customer(2, 1, customer_name="Jose Gil"),
        customer(3, 1, customer_name="Jose Gil", customer_code="X"),
        customer(4, customer_code="X"),
        customer(5, customer_name="Eva", city=None, customer_code=" "),
        customer(6, customer_name="Eva", city=None, customer_code=" "),
    ]
    groups_df = queries.customer_identity_groups(
        spark, write_tables(tmp_path, source_rows)
    )
    assert rows(groups_df) == [
        (1, 1, 4),
        (2, 1, 4),
        (3, 1, 4),
        (4, 1, 4),
        (5, 5, 1),
        (6, 6, 1),
    ]
