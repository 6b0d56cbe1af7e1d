"""Jobs on whole rows don't leave it to the size of the input files how many rows a task holds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pacekit.llm import quality as text_quality
from pacekit.plans import careers, changes, cleaning, events, history, profile, quality
from pacekit.schema import RESULT_COLUMNS


def made_up_results(spark):
    kinds = {"event_year": "int", "event_num_finishers": "int", "athlete_birth_year": "double"}
    rows = spark.range(12).selectExpr("id AS result_id", *[
        f"CAST({'2000 + ' if c == 'event_year' else ''}id % 4 AS {kinds.get(c, 'string')}) AS {c}" for c in RESULT_COLUMNS])
    return rows.coalesce(1)


@pytest.mark.parametrize("job", [quality.distinct_results, quality.repeated_results, cleaning.standardized_results])
def test_rows_are_dealt_out_before_they_are_merged(spark, capsys, job):
    found = job(made_up_results(spark))
    found.explain()
    assert "REPARTITION_BY_COL" in capsys.readouterr().out
    first = "first_result_id" if "first_result_id" in found.columns else "result_id"
    assert sorted(r[first] for r in found.collect()) == [0, 1, 2, 3]


def test_wide_rows_are_made_where_their_means_are(spark, capsys):
    found = history.athlete_year_pivot(made_up_results(spark), [2000, 2001])
    found.explain()
    assert "pivotfirst" not in capsys.readouterr().out
    assert {r.athlete_id: (r.y2000, r.y2001) for r in found.collect()} == {
        "0": (0.0, None), "1": (None, 1.0), "2": (None, None), "3": (None, None)}


def test_a_profile_needs_no_wide_table_of_athletes(spark, dealt_by):
    found = profile.athlete_profile(made_up_results(spark))
    # Only the search for athletes with very many results deals rows out by athlete before the profile itself does.
    assert sum("hashpartitioning(athlete_id" in line for line in dealt_by) == 1
    assert {r.athlete_id: (r.y2000, r.y2001, r.top_3_finishes, r.top_events, r.num_different_distances)
            for r in found.collect()} == {
        "0": (0.0, None, 3, ["0"] * 3, 1), "1": (None, 1.0, 3, ["1"] * 3, 1),
        "2": (None, None, 3, ["2"] * 3, 1), "3": (None, None, 3, ["3"] * 3, 1)}


def test_subtotals_do_not_repeat_athletes(spark, capsys):
    found = careers.participation_subtotals(made_up_results(spark))
    found.explain()
    repeated = [line for line in capsys.readouterr().out.splitlines() if "Expand " in line]
    assert repeated and not any("athlete_id" in line for line in repeated)
    assert {r.athletes for r in found.where("level = ''").collect()} == {4}


def test_events_are_paired_by_number(spark, capsys):
    rows = [("b", "1"), ("a", "1"), ("c", "1"), ("a", "2"), ("b", "2")]
    found = events.related_events(spark.createDataFrame(rows, "event_name string, athlete_id string").coalesce(1))
    found.explain()
    assert "hashpartitioning(event_name" not in capsys.readouterr().out  # names would take most of the room in the pairs
    assert {tuple(r) for r in found.collect()} == {
        ("a", 1, "b", 2, 1.0), ("a", 2, "c", 1, 0.5), ("b", 1, "a", 2, 1.0), ("b", 2, "c", 1, 0.5), ("c", 1, "a", 1, 0.5), ("c", 2, "b", 1, 0.5)}


def test_results_without_a_change_are_not_shuffled(spark, capsys):
    results = made_up_results(spark)
    late = "CAST('2024-01-01' AS timestamp) AS received_at"
    postings = results.where("result_id < 2").selectExpr("result_id AS posting_id", late, *RESULT_COLUMNS)
    withdrawals = results.where("result_id = 2").selectExpr("result_id AS withdrawal_id", late, *changes.IDENTITY)
    spark.conf.set("pacekit.broadcast.maxRows", "2")  # the three changed identities are too many to send
    try:
        found = changes.merge_result_changes(results, postings, withdrawals)
        found.explain()
    finally:
        spark.conf.unset("pacekit.broadcast.maxRows")
    assert "getbit" in capsys.readouterr().out
    assert sorted((r.result_id is None, r.result_id or r.posting_id) for r in found.collect()) == [
        (False, 3), (False, 7), (False, 11), (True, 0), (True, 1)]


class FewAtOnce:
    """A stand-in for a quality model: only texts that come two or fewer at a time are good."""

    def scores(self, texts):
        return np.full(len(texts), float(len(texts) <= 2))


def test_long_texts_are_scored_a_few_at_a_time(spark):
    texts = spark.range(9).select("id", F.repeat(F.lit("word "), 25_000).alias("text")).coalesce(1)
    assert text_quality.good_documents(texts, FewAtOnce()).count() == 9
