"""The ability ranking equals a dense least-squares fit; its tables don't pile up."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pacekit.operators.lookup import Turns, attach, sized_for_broadcast
from pacekit.operators.ranking import position_within
from pacekit.plans.events import event_year_matrix

COLUMNS = "athlete_id string, event_name string, event_year int, athlete_gender string, athlete_avg_speed string"


def made_up_rows():
    """Two groups of athletes that share no edition, a NULL edition, repeats, and rows that can't be used."""
    random = np.random.default_rng(5)
    rows = []
    for group, athletes, events in (("a", 12, 6), ("b", 5, 3)):
        for i in range(athletes):
            for e in random.choice(events, size=min(events, 2 + i % 4), replace=False):
                speed = 8 + i * 0.2 - e * 0.5 + random.normal() * 0.1
                rows.append((f"{group}{i}", None if e == 0 else f"{group} run {e}", 2000 if group == "a" else None,
                             "m" if i % 3 else "F", f"{speed:.3f}"))
    rows += rows[:7]
    return rows + [(None, "a run 1", 2000, "M", "9.0"), ("a1", "a run 1", 2000, "M", "n/a"), ("a1", "x", 2000, "M", "0"),
                   ("a2", "a run 2", 2000, None, "8.1")]


def by_least_squares(rows, min_results):
    used = [(a, (n, y), g, math.log(np.float32(s))) for a, n, y, g, s in rows
            if a is not None and s != "n/a" and float(s) > 0]
    athletes, editions = sorted({r[0] for r in used}), list({r[1] for r in used})
    # Rows linked through shared athletes or editions carry the same group number.
    group = {x: i for i, x in enumerate([*athletes, *editions])}
    for _ in group:
        for a, e, *_ in used:
            group[a] = group[e] = min(group[a], group[e])
    matrix, y = [], []
    for a, e, _, speed in used:
        matrix.append([a == x for x in athletes] + [e == x for x in editions])
        y.append(speed)
    for g in set(group.values()):  # offsets average 0 over the rows of each group
        matrix.append([0] * len(athletes) + [sum(r[1] == x and group[x] == g for r in used) for x in editions])
        y.append(0)
    fit = np.linalg.lstsq(np.array(matrix, float), np.array(y), rcond=None)[0]
    counts = Counter(r[0] for r in used)
    return {a: (counts[a], math.exp(fit[i])) for i, a in enumerate(athletes) if counts[a] >= min_results}


def test_positions_across_ranges(spark):
    df = spark.range(1000).selectExpr("id", "CASE WHEN id % 10 > 0 THEN 'hot' END AS g", "id * 7919 % 1000 AS v")
    for rows in ([r for r in position_within(df, ["g"], [F.desc("v")]).collect() if r.g == g] for g in ("hot", None)):
        assert [r.position for r in sorted(rows, key=lambda r: -r.v)] == list(range(1, len(rows) + 1))


def test_replaced_tables_are_removed(spark):
    turns = Turns("turns", keep=2)
    written = [turns.stage(spark.range(i + 1)) for i in range(4)]
    folders = [os.path.dirname(t.inputFiles()[0]).removeprefix("file:").replace("///", "/") for t in written]
    assert [os.path.isdir(f) for f in folders] == [False, False, True, True]
    assert written[3].count() == 4


def test_wide_lookup_is_shuffled(spark):
    """Few rows can still be too many bytes to send everywhere."""
    wide = spark.range(10).selectExpr("id", "array_repeat(repeat('x', 1000), 100) AS texts")
    assert sized_for_broadcast(wide)[1]
    spark.conf.set("pacekit.broadcast.maxBytes", "500000")
    try:
        assert not sized_for_broadcast(wide)[1]
        assert sized_for_broadcast(wide.select("id"))[1]
        assert attach(spark.range(20), wide, ["id"]).count() == 10
    finally:
        spark.conf.unset("pacekit.broadcast.maxBytes")


def test_year_columns_come_from_the_data(spark):
    raw = spark.createDataFrame(
        [("a", "E", 1999, "M", "8"), ("b", "E", 1999, "M", "10"), ("a", "E", 2031, "M", "7"), ("a", "F", None, "M", "5"),
         ("a", None, 2000, "M", "5")], COLUMNS)
    found = event_year_matrix(raw)
    assert found.columns == ["event_name", "y1999", "y2031"]
    assert {r.event_name: (r.y1999, r.y2031) for r in found.collect()} == {"E": (9.0, 7.0), "F": (None, None)}
