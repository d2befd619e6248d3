from datetime import date, timedelta
from random import Random

from tests.support.results import evaluate
from tillhouse.functions.dates import (
    age,
    age_by_days,
    to_date_key,
    from_date_key,
    season,
)

DATE_PAIR_SCHEMA = "born date, today date"


def test_date_key_round_trip(spark):
    dates = [(date(2025, 3, 9),), (date.min,)]
    assert evaluate(spark, to_date_key("d"), "d date", dates) == [20250309, 10101]
    assert evaluate(spark, from_date_key(to_date_key("d")), "d date", dates) == [
        day for (day,) in dates
    ]


def test_season_uses_southern_hemisphere(spark):
    dates = [(date(2024, month, 1),) for month in (12, *range(1, 12))] + [(None,)]
    seasons = [
        name for name in ("Verano", "Otoño", "Invierno", "Primavera") for _ in range(3)
    ]
    assert evaluate(spark, season("d"), "d date", dates) == [*seasons, None]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    birth_date = date(2004, 2, 29)
    date_pairs = [
        (birth_date, date(2025, 2, 28)),
        (birth_date, date(2025, 3, 1)),
        (None, date(2025, 3, 1)),
    ]
    assert evaluate(spark, age("born", "today"), DATE_PAIR_SCHEMA, date_pairs) == [
        20,
        21,
        None,
    ]


def test_age_functions_match_reference_around_past_and_future_birthdays(spark):
    rng, date_pairs = Random(1), []
    for _ in range(2000):
        birth_date = date(1950, 1, 1) + timedelta(days=rng.randrange(30000))
        offset_days = round(rng.randint(-5, 70) * 365.25) + rng.randint(-2, 2)
        date_pairs.append((birth_date, birth_date + timedelta(days=offset_days)))
    calendar_ages = [
        t.year - b.year - ((t.month, t.day) < (b.month, b.day)) for b, t in date_pairs
    ]
    day_count_ages = [
        int((today - birth_date).days / 365.25) for birth_date, today in date_pairs
    ]
    assert (
        evaluate(spark, age("born", "today"), DATE_PAIR_SCHEMA, date_pairs)
        == calendar_ages
    )
    assert (
        evaluate(spark, age_by_days("born", "today"), DATE_PAIR_SCHEMA, date_pairs)
        == day_count_ages
    )
