"""Form, event names and careers on small tables made up for the tests."""

from __future__ import annotations

import random

import duckdb
import pytest

from pacekit.plans.careers import career_survival, participation_subtotals
from pacekit.plans.event_names import UNIFIED_EVENT_NAMES_SQL, unified_event_names
from pacekit.plans.form import exponential_mean_speed
from tests.compare import assert_same_rows


def test_exponential_mean_over_gaps_and_missing_values(spark):
    rows = [(1, "a", 2000, "10"), (2, "a", 2000, "12"), (3, "a", 2002, "20"), (4, "a", 2001, "n/a"), (5, "a", None, "99"),
            (6, None, 2000, "5"), (7, None, 2001, "7"), (8, "b", 1000, "8"), (9, "b", 9000, None), (10, "c", 2000, None)]
    raw = spark.createDataFrame(rows, "result_id long, athlete_id string, event_year int, athlete_avg_speed string")
    found = {r["result_id"]: r["exponential_mean"] for r in exponential_mean_speed(raw).collect()}
    expected = {1: 11.0, 2: 11.0, 3: (20 + 22 / 4) / 1.5, 4: 11.0, 5: None, 6: 5.0, 7: 9.5 / 1.5, 8: 8.0, 9: 8.0, 10: None}
    assert found == {k: v if v is None else pytest.approx(v) for k, v in expected.items()}
    plain = {r["result_id"]: r["exponential_mean"] for r in exponential_mean_speed(raw, decay=1).collect()}
    assert plain[3] == pytest.approx(14) and plain[7] == pytest.approx(6)
    with pytest.raises(ValueError):
        exponential_mean_speed(raw, decay=0)


def test_event_names_equal_all_pairs_by_edit_distance(spark):
    chance = random.Random(2)
    names = ["".join(chance.choices("aB1( ", (6, 4, 1, 1, 1), k=chance.randint(0, 7))) for _ in range(250)]
    names += ["Abcd  Run (GER)", "abdc run (GER)", "abcd run (GBR)", "Abcd Run 2 (GER)", "Abcd Run 3 (GER)", None]
    raw = spark.createDataFrame([(n,) for n in names], "event_name string")
    con = duckdb.connect()
    con.execute("CREATE TABLE race_results (event_name VARCHAR)")
    con.executemany("INSERT INTO race_results VALUES (?)", [(n,) for n in names])
    found = unified_event_names(raw)
    assert_same_rows(found, con, UNIFIED_EVENT_NAMES_SQL)
    assert {r["event_name"]: r["unified_name"] for r in found.collect()}["abdc run (GER)"] == "Abcd  Run (GER)"
    renamed = raw.join(found, "event_name").select("unified_name").toDF("event_name")
    assert all(r["event_name"] == r["unified_name"] for r in unified_event_names(renamed).collect())


def test_survival_counts_careers_still_going_on_as_at_risk(spark):
    careers = {"a": (2000, 2000), "b": (2000, 2002), "c": (2010, 2010), "d": (2001, 2004), "e": (2005, 2007), "f": (None, None)}
    rows = [(k, y) for k, span in careers.items() for y in span] * 2
    found = career_survival(spark.createDataFrame(rows, "athlete_id string, event_year int")).orderBy("career_years").collect()
    # Worked by hand: only the career of 2010 may still go on.
    assert [tuple(r)[:3] for r in found] == [(0, 5, 1), (2, 3, 2), (3, 1, 1)]
    assert [r["survival"] for r in found] == pytest.approx([4 / 5, 4 / 15, 0])


def test_subtotals_tell_missing_values_from_totals(spark):
    rows = [("a", 2000, "GER", "M"), ("a", 2000, " ger", "m"), ("b", 2000, None, "F"), (None, 2001, "GER", "F")]
    raw = spark.createDataFrame(rows, "athlete_id string, event_year int, athlete_country string, athlete_gender string")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in participation_subtotals(raw).collect()}
    assert found["", None, None, None] == (4, 2)
    assert found["athlete_country", None, None, None] == (1, 1)
    assert found["athlete_country", None, "GER", None] == (3, 1)
    assert found["event_year,athlete_gender", 2000, None, "M"] == (2, 1)
