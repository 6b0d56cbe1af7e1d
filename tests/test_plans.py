"""Jobs on small made-up result tables with answers worked out by hand."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pacekit.plans import explore, history, podiums, profile, results, summaries
from pacekit.schema import RAW_RESULT_SCHEMA
from pacekit.sources.tables import read_table
from pacekit.streaming import feed
from tests.conftest import data_root

DEFAULTS = {
    "event_year": 2019, "event_dates": "2019-06-15", "event_name": "Test Run (GER)", "event_distance": "50km",
    "event_num_finishers": 10, "athlete_performance": "4:00:00 h", "athlete_club": None,
    "athlete_country": "GER", "athlete_birth_year": 1980.0, "athlete_gender": "M",
    "athlete_age_category": "M35", "athlete_avg_speed": "10.000", "athlete_id": "1",
}


def raw_results(spark, rows):
    """Made-up results: each row overrides some default columns."""
    data = [(i + 1, *[{**DEFAULTS, **r}[f.name] for f in RAW_RESULT_SCHEMA.fields]) for i, r in enumerate(rows)]
    schema = "result_id long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_RESULT_SCHEMA.fields)
    return spark.createDataFrame(data, schema)


def test_ranks_use_rows_without_category(spark):
    raw = raw_results(spark, [
        {"athlete_avg_speed": "12", "athlete_gender": None, "athlete_id": "1"},
        {"athlete_avg_speed": "11", "athlete_id": "2"},
        {"athlete_avg_speed": "10", "athlete_id": "3"},
    ])
    got = sorted((r["athlete_id"], r["rank_in_event"]) for r in results.ranked_results(raw).collect())
    assert got == [("2", 2), ("3", 3)]


def test_profile_staging(spark):
    raw = raw_results(spark, [
        {"event_year": 2019, "athlete_avg_speed": "8", "athlete_country": None},
        {"event_year": 2020, "athlete_avg_speed": "10"},
    ])
    rows = profile.athlete_profile(raw).collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row["cumulative_events"], row["prev_speed"], row["speed_ema"]) == (2, 8.0, 10.0)
    assert row["y2020"] == 10.0 and row["y2019"] is None


def test_podium_lists(spark):
    raw = raw_results(spark, [
        {"event_name": "B", "athlete_id": "1", "athlete_avg_speed": "12"},
        {"event_name": "A", "event_year": 2018, "athlete_id": "1", "athlete_avg_speed": "12"},
        {"event_name": "A", "event_year": 2017, "athlete_id": "1", "athlete_avg_speed": "12"},
        {"event_name": "C", "athlete_id": "2", "athlete_avg_speed": "5"},
        {"event_name": "C", "athlete_id": "x1", "athlete_avg_speed": "9"},
        {"event_name": "C", "athlete_id": "x2", "athlete_avg_speed": "8"},
        {"event_name": "C", "athlete_id": "x3", "athlete_avg_speed": "7"},
    ])
    by_athlete = {r["athlete_id"]: (r["top_3_finishes"], r["top_events"])
                  for r in podiums.results_with_podiums(raw).collect()}
    assert by_athlete["1"] == (3, ["A", "A", "B"])
    assert by_athlete["2"] == (None, None)


def test_country_stats_and_distances(spark):
    raw = raw_results(spark, [
        {"athlete_avg_speed": "8", "event_distance": "50km"},
        {"athlete_avg_speed": "10", "event_distance": "50km"},
        {"athlete_avg_speed": "12", "event_distance": "50mi"},
        {"athlete_avg_speed": None, "event_distance": None},
        {"athlete_country": "SUI", "athlete_id": "2"},
    ])
    stats = {r["athlete_country"]: tuple(r)[1:] for r in summaries.country_speed_stats(raw).collect()}
    assert stats["GER"] == (1, 10.0, 2.0)
    assert stats["SUI"] == (1, 10.0, None)
    counts = {r["athlete_id"]: r["num_different_distances"] for r in summaries.distances_per_athlete(raw).collect()}
    assert counts == {"1": 2, "2": 1}


def test_pivot_with_null_period(spark):
    raw = raw_results(spark, [
        {"event_year": 2019, "athlete_avg_speed": "8"},
        {"event_year": 2019, "athlete_avg_speed": "10"},
        {"event_year": None, "athlete_avg_speed": "7"},
    ])
    typed = results.with_speed(raw)
    wide = history.pivot_mean(typed, "athlete_id", "event_year", "athlete_avg_speed", [None, 2019, 2020])
    assert wide.columns == ["athlete_id", "y_null", "y2019", "y2020"]
    assert tuple(wide.collect()[0]) == ("1", 7.0, 9.0, None)


def test_profile_has_a_column_for_every_year_in_the_data(spark):
    raw = read_table(spark, os.path.join(data_root(), "sf0.001"), "race_results").withColumn(
        "event_year", F.when(F.col("event_year") == 2024, 2031).otherwise(F.col("event_year")))
    columns = profile.athlete_profile(raw).columns
    assert "y2031" in columns and "y2024" not in columns


def test_days_are_utc_in_any_session_time_zone(spark):
    rows = spark.sql("SELECT timestamp_seconds(1704067199 + n) AS received_at, 'GER' AS athlete_country FROM range(2) t(n)")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        days = {str(r["day"]) for r in feed.daily_country_postings_stream(rows).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == {"2023-12-31", "2024-01-01"}


def test_estimates_are_close_in_thousands_of_small_groups(spark):
    raw = spark.range(50_000).select(F.concat(F.lit("Race "), F.floor(F.col("id") / 10)).alias("event_name"),
                                     F.concat(F.lit("GE"), F.floor(F.col("id") / 10)).alias("athlete_country"),
                                     F.col("id").cast("string").alias("athlete_id"))
    assert explore.approx_distinct_athletes_per_event(raw).where("athletes <> 10").count() == 0
    assert explore.approx_distinct_athletes_by_country(raw).where("num_athletes <> 10").count() == 0
