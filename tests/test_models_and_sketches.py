"""Models, sketches and sampling: checked against exact or brute-force answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from pacekit.plans import explore
from tests.conftest import data_root


def _results(spark, folder="sf0.01"):
    return spark.read.parquet(os.path.join(data_root(), folder, "race_results.parquet"))


def test_approx_distinct_within_five_percent(spark):
    raw = _results(spark)
    approx = {r[0]: r[1] for r in explore.approx_distinct_athletes_by_country(raw).collect()}
    exact = {r[0]: r[1] for r in raw.groupBy("athlete_country").agg(F.count_distinct("athlete_id")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark):
    raw = _results(spark)
    got = explore.approx_edition_median_speed(raw).collect()
    speeds = {}
    for r in raw.select("event_name", "event_year",
                        F.regexp_extract("athlete_avg_speed", r"^\s*([0-9.]+)\s*$", 1).alias("s")).collect():
        if r["s"]:
            speeds.setdefault((r["event_name"], r["event_year"]), []).append(float(r["s"]))
    for r in got:
        values = sorted(speeds.get((r["event_name"], r["event_year"]), []))
        if not values:
            assert r["median_speed"] is None
            continue
        n = len(values)
        positions = [k + 1 for k, v in enumerate(values) if abs(v - r["median_speed"]) < 1e-3]
        assert any(abs(k - 0.5 * n) <= 0.01 * n + 1 for k in positions)


def test_sample_is_reproducible_and_sized(spark):
    raw = _results(spark)
    a = explore.sampled_results(raw, 0.01, 42)
    b = explore.sampled_results(raw.repartition(7), 0.01, 42)
    ids_a = sorted(r[0] for r in a.select("result_id").collect())
    assert ids_a == sorted(r[0] for r in b.select("result_id").collect())
    n = raw.count()
    assert abs(len(ids_a) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
