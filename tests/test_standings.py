"""Withdrawals in the standings and in the results table, on made-up postings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pacekit.plans.changes import merge_result_changes
from pacekit.schema import RAW_RESULT_SCHEMA
from pacekit.streaming.feed import FEED_SCHEMA
from pacekit.streaming.standings import WITHDRAWAL_SCHEMA, result_states, standings, withdrawn_results


def day(n):
    return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)


def postings(spark, rows):
    names = FEED_SCHEMA.names
    full = [dict(zip(("posting_id", "received_at", "athlete_id", "athlete_avg_speed"), r), event_name="Run") for r in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], FEED_SCHEMA)


def withdrawals(spark, rows):
    return spark.createDataFrame([(i, at, "Run", None, who, why) for i, at, who, why in rows], WITHDRAWAL_SCHEMA)


POSTED = [(1, day(1), "a", "12.0"), (2, day(1), "b", "11.0"), (3, day(1), "c", "11.0"), (4, day(1), "d", "n/a"),
          (5, day(5), "e", "10.0"), (6, day(2), None, "20.0"), (7, day(3), "b", "9.0"), (1, day(1), "a", "12.0")]
WITHDRAWN = [(1, day(1), "a", "late"), (2, day(4), "e", "reinstated on day 5"), (3, day(2), "b", "posted again on day 3"),
             (4, day(9), "nobody", None), (5, day(9), None, None), (1, day(1), "a", "late")]


def test_withdrawn_results_move_the_others_up(spark):
    expected = {"b": (7, 3, 4), "c": (3, 1, 2), "d": (4, 4, 5), "e": (5, 2, 3)}
    for step in (1, -1):  # the order of arrival doesn't matter
        states = result_states(postings(spark, POSTED[::step]), withdrawals(spark, WITHDRAWN[::step]))
        got = {r.athlete_id: (r.posting_id, r.place, r.place_before) for r in standings(states).collect()}
        assert got == expected
        assert [(r.athlete_id, r.reason) for r in withdrawn_results(states).collect()] == [("a", "late")]


def test_merging_changes_twice_changes_nothing(spark):
    stored = [("a", "1"), ("a", "2"), ("b", "3"), ("x", "4"), (None, "5"), (None, "5")]
    names = RAW_RESULT_SCHEMA.names
    rows = [tuple({"event_name": "Run", "athlete_id": a, "athlete_avg_speed": s}.get(n) for n in names) for a, s in stored]
    results = spark.createDataFrame(rows, RAW_RESULT_SCHEMA).withColumn("result_id", F.monotonically_increasing_id())
    changes = postings(spark, POSTED), withdrawals(spark, WITHDRAWN)
    once = merge_result_changes(results, *changes)
    kept = sorted((r.athlete_id or "", r.athlete_avg_speed, r.posting_id or 0) for r in once.collect())
    assert kept == [("", "5", 0), ("", "5", 0), ("b", "9.0", 7), ("c", "11.0", 3), ("d", "n/a", 4), ("e", "10.0", 5), ("x", "4", 0)]
    twice = merge_result_changes(once, *changes)
    assert sorted((r.athlete_id or "", r.athlete_avg_speed, r.posting_id or 0) for r in twice.collect()) == kept
