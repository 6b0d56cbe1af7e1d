"""Yearly ratings against a plain loop, on results made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from pacekit.plans.ratings import athlete_rating_history


def plain_ratings(rows):
    editions = defaultdict(dict)
    for athlete, event, year, speed in rows:
        if None not in (athlete, event, year) and speed != "n/a":
            field = editions[year, event]
            field[athlete] = max(float(speed), field.get(athlete, 0))
    ratings, history = defaultdict(lambda: 1500.0), {}
    for year in sorted({y for y, _ in editions}):
        gains, raced = defaultdict(float), defaultdict(int)
        for field in (f for (y, _), f in editions.items() if y == year):
            for athlete, speed in field.items():
                others = [(s, ratings[a]) for a, s in field.items() if a != athlete]
                raced[athlete] += 1
                if others:
                    share = sum((s < speed) + (s == speed) / 2 for s, _ in others) / len(others)
                    mean = sum(r for _, r in others) / len(others)
                    gains[athlete] += 32 * (share - 1 / (1 + 10 ** ((mean - ratings[athlete]) / 400)))
        for athlete in raced:
            ratings[athlete] += gains[athlete]
            history[athlete, year] = (raced[athlete], ratings[athlete])
    return history


def test_ratings_equal_a_plain_loop(spark):
    chance = random.Random(6)
    rows = [(chance.choice("abcdefghij"), chance.choice(["x", "y", "z"]), chance.choice([2001, 2002, 2005, 2006]),
             str(chance.choice([9.5, 10, 10.25, 11]))) for _ in range(90)]
    rows += [("k", "alone", 2003, "9"), (None, "x", 2001, "9"), ("a", None, 2001, "9"), ("a", "x", 2001, "n/a"), ("a", "x", None, "9")]
    raw = spark.createDataFrame(rows * 2, "athlete_id string, event_name string, event_year int, athlete_avg_speed string")
    found = {(r["athlete_id"], r["event_year"]): (r["editions"], r["rating"]) for r in athlete_rating_history(raw).collect()}
    expected = plain_ratings(rows)
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)


def test_results_are_rated_without_event_names(spark, dealt_by):
    """Names would take most of the room of the results that are dealt out for every year."""
    rows = [("a", "x", 2001, "10"), ("b", "x", 2001, "9"), ("a", "x", 2002, "9")]
    raw = spark.createDataFrame(rows, "athlete_id string, event_name string, event_year int, athlete_avg_speed string")
    found = {(r.athlete_id, r.event_year): r.rating for r in athlete_rating_history(raw).collect()}
    assert found == {("a", 2001): 1516, ("b", 2001): 1484, ("a", 2002): 1516}
    assert dealt_by and not any("event_name" in line and ("athlete_id" in line or "event_year" in line) for line in dealt_by)
