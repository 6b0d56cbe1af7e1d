"""Operators on small hand-built tables with known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pacekit.operators.components import components
from pacekit.operators.history import history
from pacekit.operators.lookup import attach
from pacekit.operators.ranking import percent_rank_within, rank_within, top_k_with_ties
from pacekit.plans.users import latest_per_key


def _by_id(df, *cols):
    return [tuple(r) for r in df.orderBy("id").select(*cols).collect()]


def test_rank_ties_and_nulls(spark):
    speeds = [12.0, 11.0, 10.0, 10.0, 9.0, None]
    df = spark.createDataFrame([(i, "A", s) for i, s in enumerate(speeds)], "id int, g string, v float")
    ranked = rank_within(df, ["g"], "v", "r")
    assert [r for (r,) in _by_id(ranked, "r")] == [1, 2, 3, 3, 5, 6]
    assert top_k_with_ties(df, ["g"], "v", 3, "r").count() == 4


def test_rank_all_null_and_null_groups(spark):
    rows = [(0, None, None), (1, None, None), (2, "B", None), (3, None, 5.0)]
    df = spark.createDataFrame(rows, "id int, g string, v float")
    got = _by_id(rank_within(df, ["g"], "v", "r"), "r")
    # NULL group: 5.0 ranks 1, the two NULL speeds share rank 2; group B: all NULL -> 1.
    assert got == [(2,), (2,), (1,), (1,)]


def test_rank_equals_window_rank(spark):
    rows = [(i, f"e{i % 7}" if i % 11 else None, float((i * 37) % 13) if i % 5 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, g string, v float").repartition(5)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    expected = _by_id(df.withColumn("r", F.rank().over(w)), "id", "r")
    assert _by_id(rank_within(df, ["g"], "v", "r"), "id", "r") == expected


def test_percent_rank(spark):
    speeds = [None, 8.0, 10.0, 10.0, 12.0]
    df = spark.createDataFrame([(i, "A", s) for i, s in enumerate(speeds)], "id int, g string, v float")
    got = [p for (p,) in _by_id(percent_rank_within(df, ["g"], "v", "p"), "p")]
    assert got == [0.0, 0.25, 0.5, 0.5, 1.0]
    lone = spark.createDataFrame([(0, "B", 3.0)], "id int, g string, v float")
    assert _by_id(percent_rank_within(lone, ["g"], "v", "p"), "p") == [(0.0,)]


def test_history_frames(spark):
    # (year, speed) in tie-break order; a NULL-year row and another athlete added.
    rows = [(1, "a", 2019, 8.0, "x"), (2, "a", 2019, 10.0, "y"), (3, "a", 2021, 12.0, None),
            (4, "a", None, 7.0, "z"), (5, None, 2020, 9.0, "w"), (6, None, 2020, None, "v")]
    df = spark.createDataFrame(rows, "id int, who string, year int, v float, name string")
    out = history(df, "who", "year", "id", value="v", counted="name", running_count="n",
                  previous="prev", change="delta", running_mean="mean")
    got = _by_id(out, "id", "n", "prev", "delta", "mean")
    assert got == [
        (1, 2, 7.0, 1.0, 25 / 3),
        (2, 3, 8.0, 2.0, 25 / 3),
        (3, 3, 10.0, 2.0, 37 / 4),
        (4, 1, None, None, 7.0),
        (5, 1, None, None, 9.0),
        (6, 2, 9.0, None, 9.0),
    ]


def test_latest_per_key_keeps_whole_row(spark):
    rows = [
        (1, 1, "old", "2023-05-10", 5), (2, 1, "new", "2023-06-15", 5), (3, 2, "same-day-low", "2023-07-01", 1),
        (4, 2, "same-day-high", "2023-07-01", 2), (5, 3, "no-date", None, 9), (6, 3, "dated", "2020-01-01", 9),
        (7, None, "null-a", "2021-01-01", 0), (8, None, "null-b", "2022-01-01", 0),
    ]
    df = spark.createDataFrame(rows, "id long, user long, name string, d string, rank int").withColumn(
        "d", F.to_date("d")
    )
    out = latest_per_key(df, ["user"], "d", "id")
    assert sorted(r["name"] for r in out.collect()) == ["dated", "new", "null-b", "same-day-high"]
    assert {r["rank"] for r in out.collect()} == {5, 2, 9, 0}
    again = latest_per_key(out, ["user"], "d", "id")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_attach_broadcast_equals_shuffle(spark):
    rows = [(i, f"k{i % 5}" if i % 4 else None) for i in range(50)]
    df = spark.createDataFrame(rows, "id int, k string")
    lookup = df.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    for null_safe in (False, True):
        for how in ("inner", "left"):
            small = _by_id(attach(df, lookup, ["k"], how=how, null_safe=null_safe), "id", "n")
            big = _by_id(attach(df, lookup, ["k"], how=how, null_safe=null_safe, max_rows=0), "id", "n")
            assert small == big
    plan = attach(df, lookup, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def _history_rows(spark, case):
    if case == "mixed":
        rows = [(i, f"a{i % 3}" if i % 7 else None, 2000 + (i * 13) % 5 if i % 11 else None,
                 float((i * 29) % 17) if i % 4 else None, "n" if i % 6 else None) for i in range(300)]
    elif case == "one hot athlete with a far-off id":
        rows = [(i if i else 10**15, "a" if i % 10 else "b", 2000 + i % 4, float(i % 9), "n") for i in range(300)]
    else:
        rows = [(i, "a", i * 7 % 1000, float(i % 9), "n") for i in range(300)]
    return spark.createDataFrame(rows, "id long, who string, year int, v float, name string")


@pytest.mark.parametrize("hot_rows", ["1000000", "90", "5"])
@pytest.mark.parametrize("case", ["mixed", "one hot athlete with a far-off id", "a period on every row"])
def test_history_of_hot_and_ordinary_groups(spark, case, hot_rows):
    df = _history_rows(spark, case)
    spark.conf.set("pacekit.hotGroupRows", hot_rows)
    try:
        out = history(df, "who", "year", "id", value="v", counted="name", running_count="n",
                      previous="prev", change="delta", running_mean="mean")
        got = _by_id(out, "id", "n", "prev", "delta", "mean")
    finally:
        spark.conf.unset("pacekit.hotGroupRows")
    w = Window.partitionBy("who").orderBy(F.col("year").asc_nulls_first(), "id")
    plain = df.select(
        "id",
        F.count("name").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
        F.lag("v").over(w).alias("prev"),
        (F.col("v") - F.lag("v").over(w)).alias("delta"),
        F.avg("v").over(Window.partitionBy("who").orderBy(F.col("year").asc_nulls_first())).alias("mean"),
    )
    expected = _by_id(plain, "id", "n", "prev", "delta", "mean")
    assert got == expected


@pytest.mark.parametrize("hot_rows", ["1000000", "90", "5"])
def test_what_is_known_of_whole_groups(spark, hot_rows):
    df = _history_rows(spark, "mixed")
    spark.conf.set("pacekit.hotGroupRows", hot_rows)
    try:
        out = history(df, "who", "year", "id", value="v", period_means="means",
                      totals={"rows": F.count(F.lit(1)), "values": F.collect_set("v")})
        got = {r.id: (r.rows, sorted(r["values"]), r.means) for r in out.collect()}
    finally:
        spark.conf.unset("pacekit.hotGroupRows")
    rows = df.collect()
    assert got.keys() == {r.id for r in rows}
    for r in rows:
        group = [x for x in rows if x.who == r.who]
        years = {x.year for x in group if x.year is not None and x.v is not None}
        by_year = {y: [x.v for x in group if x.year == y and x.v is not None] for y in years}
        assert got[r.id][:2] == (len(group), sorted({x.v for x in group if x.v is not None}))
        assert got[r.id][2] == pytest.approx({y: sum(v) / len(v) for y, v in by_year.items()})


def test_hot_and_ordinary_groups_rank_alike(spark):
    rows = [(i, f"e{i % 4}" if i % 9 else None, float((i * 31) % 11) if i % 6 else None) for i in range(120)]
    rows += [(1000 + i, "small", float(i % 2)) for i in range(3)]
    df = spark.createDataFrame(rows, "id int, g string, v float")
    down = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    up = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first())
    expected_rank = _by_id(df.withColumn("r", F.rank().over(down)), "id", "r")
    expected_pct = _by_id(df.withColumn("p", F.percent_rank().over(up)), "id", "p")
    expected_top = _by_id(df.withColumn("r", F.rank().over(down)).filter("r <= 2"), "id", "r")
    for bound in ("3", "1000000"):
        spark.conf.set("pacekit.hotGroupRows", bound)
        try:
            assert _by_id(rank_within(df, ["g"], "v", "r"), "id", "r") == expected_rank
            assert _by_id(percent_rank_within(df, ["g"], "v", "p"), "id", "p") == expected_pct
            assert _by_id(top_k_with_ties(df, ["g"], "v", 2, "r"), "id", "r") == expected_top
        finally:
            spark.conf.unset("pacekit.hotGroupRows")


def test_rank_lookups_match_windows_for_any_value_split(spark):
    from pyspark.sql import Window

    from pacekit.operators.ranking import percent_rank_lookup, rank_lookup

    inf, nan = float("inf"), float("nan")
    # Made-up values for the test: ties, NULLs, a NULL group, NaN, infinities and negatives.
    values = {
        "a": [5.0, 5.0, 1.25, None, None, -3.0, 7.5, 7.5, 7.5, 0.0, 2.0],
        "b": [nan, inf, -inf, 1.0, 1.0, None, nan, 3.5],
        None: [2.0, None, 2.0, 9.0],
        "c": [4.0],
        "d": [None, None],
    }
    rows = [(g, v) for g, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    desc = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    asc = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first())
    expected = {
        (g, repr(v)): (r, p)
        for g, v, r, p in df.select("g", "v", F.rank().over(desc), F.percent_rank().over(asc)).distinct().collect()
    }
    # split_above=0 takes the sub-range path even for this small input; the default takes one window.
    for split in (1, 2, 3, 4096, None):
        if split is None:
            ranks = rank_lookup(df, ["g"], "v", "r")
            pcts = percent_rank_lookup(df, ["g"], "v", "p")
        else:
            ranks = rank_lookup(df, ["g"], "v", "r", split=split, split_above=0)
            pcts = percent_rank_lookup(df, ["g"], "v", "p", split=split, split_above=0)
        cond = F.col("g").eqNullSafe(F.col("g2")) & F.col("v").eqNullSafe(F.col("v2"))
        joined = ranks.join(pcts.withColumnsRenamed({"g": "g2", "v": "v2"}), cond).select("g", "v", "r", "p")
        got = {(g, repr(v)): (r, p) for g, v, r, p in joined.collect()}
        assert got.keys() == expected.keys()
        for key, (r, p) in got.items():
            assert r == expected[key][0] and abs(p - expected[key][1]) < 1e-12


def test_components_of_stars_chains_and_rings(spark):
    star = [(9, n) for n in range(10, 20)]
    chain = [(n, n + 1) for n in range(100, 130)]
    ring = [(200, 205), (205, 203), (203, 207), (207, 200), (207, 200), (201, 201)]
    found = components(spark.createDataFrame(star + chain + ring, "u long, v long")).collect()
    expected = {n: 9 for n in range(9, 20)} | {n: 100 for n in range(100, 131)} | dict.fromkeys((200, 203, 205, 207), 200)
    assert sorted(map(tuple, found)) == sorted(expected.items())
    assert components(spark.createDataFrame([], "u long, v long")).count() == 0
