"""Profile periods and distance factors on small tables made up for the tests, with results worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from pacekit.plans.distances import distance_speed_factors
from pacekit.plans.users import user_profile_periods


def test_profiles_hold_until_the_next_one_and_may_return(spark):
    days = [dt.date(2024, 1, n) for n in range(1, 7)]
    rows = [(1, 7, "Ann", days[0], None), (2, 7, "Ann", days[1], None), (3, 7, "Bea", days[2], None), (4, 7, "Ann", days[3], None),
            (6, 7, "Cat", days[4], "c"), (5, 7, "Dot", days[4], "d"), (7, 8, None, days[0], None), (8, 8, None, days[5], None),
            (9, None, "Eve", days[0], None), (10, 7, "Eve", None, None)]
    raw = spark.createDataFrame(rows, "record_id long, user_id long, user_name string, created_date date, email string")
    assert sorted(map(tuple, user_profile_periods(raw.repartition(3)).collect()), key=str) == sorted([
        (7, days[0], days[2], "Ann", None), (7, days[2], days[3], "Bea", None), (7, days[3], days[4], "Ann", None),
        (7, days[4], None, "Cat", "c"), (8, days[0], None, None, None)], key=str)


def test_factors_use_the_best_speed_of_each_season(spark):
    rows = [("a", 2000, "50km", "10"), ("a", 2000, "50km", "8"), ("a", 2000, "100km", "5"), ("a", 2001, "100km", "9"),
            ("b", 2000, "50km", "10"), ("b", 2000, "100km", "8"), ("b", 2000, "6h", "0"), (None, 2000, "50km", "1"),
            (None, 2000, "100km", "9"), ("c", None, "50km", "1"), ("c", None, "100km", "9")]
    raw = spark.createDataFrame(rows, "athlete_id string, event_year int, event_distance string, athlete_avg_speed string")
    for repeated in (raw, raw.union(raw)):
        found = {r[:2]: r[2:] for r in map(tuple, distance_speed_factors(repeated).collect())}
        assert found == {("50km", "100km"): (2, pytest.approx(0.65)), ("100km", "50km"): (2, pytest.approx(1.625))}
