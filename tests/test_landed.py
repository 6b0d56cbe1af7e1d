"""Landed CSV lines: header checks, CSV splitting, quarantine and incremental loading."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pacekit.schema import CSV_HEADER
from pacekit.sources.landed import parse_result_lines
from pacekit.sources.loader import LoadedTables, load_result_files, read_loaded_rows, read_refused_lines

# Made-up landed lines for the test.
GOOD = '2019,15.06.2019,"Trail, the ""Big"" One (GER)",50km,120,4:30:00 h,"Club ""A"", B",GER,1978.0,M,M40,11.111,42'
SHORT = "2019,15.06.2019,Run (GER),50km,120,4:30:00 h,Club,GER,1978.0,M,M40,11.111"
LONG = GOOD + ",extra"
UNBALANCED = '2019,15.06.2019,"Run (GER),50km,120,4:30:00 h,Club,GER,1978.0,M,M40,11.111,42'
EMPTIES = "2019,,Run (GER),,,,,,1978,,,,"
BOM = "﻿"


def _lines(spark, files):
    rows = [(name, n + 1, text) for name, texts in files.items() for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


FILES = {
    "a.csv": [CSV_HEADER, GOOD, "", SHORT, GOOD + "\r", LONG, UNBALANCED, EMPTIES],
    "b.csv": [BOM + CSV_HEADER + "\r", GOOD],
    "c.csv": ["summary," + CSV_HEADER, "x," + GOOD, ""],
    "d.csv": [CSV_HEADER.rsplit(",", 1)[0], SHORT],
}


def test_parse_and_quarantine(spark):
    rows, refused = parse_result_lines(_lines(spark, FILES))
    got = {(r["file_name"], r["line_no"]): r for r in rows.collect()}
    assert sorted(got) == [("a.csv", 2), ("a.csv", 5), ("a.csv", 8), ("b.csv", 2)]
    first = got[("a.csv", 2)]
    assert first["event_name"] == 'Trail, the "Big" One (GER)'
    assert first["athlete_club"] == 'Club "A", B'
    assert first["event_year"] == 2019 and first["athlete_birth_year"] == 1978.0
    assert first["athlete_avg_speed"] == "11.111" and first["athlete_id"] == "42"
    assert got[("a.csv", 5)]["athlete_id"] == "42"
    empties = got[("a.csv", 8)]
    assert empties["event_dates"] is None and empties["athlete_id"] is None
    assert empties["athlete_birth_year"] == 1978.0 and empties["event_num_finishers"] is None
    reasons = sorted((r["file_name"], r["line_no"], r["reason"]) for r in refused.collect())
    assert reasons == [
        ("a.csv", 4, "fields"), ("a.csv", 6, "fields"), ("a.csv", 7, "fields"),
        ("c.csv", 1, "header"), ("c.csv", 2, "header"),
        ("d.csv", 1, "header"), ("d.csv", 2, "header"),
    ]


def test_every_line_accounted_once(spark):
    lines = _lines(spark, FILES)
    rows, refused = parse_result_lines(lines)
    empty = sum(1 for texts in FILES.values() for t in texts if t.strip("\r") == "")
    accepted_headers = 2
    assert rows.count() + refused.count() + empty + accepted_headers == lines.count()


def test_rerun_adds_nothing_and_partial_batches_stay_invisible(spark, scratch_dir):
    tables = LoadedTables(*(os.path.join(scratch_dir, t) for t in ("lines", "manifest")))
    lines = _lines(spark, FILES)
    assert load_result_files(lines, tables) is not None
    first = sorted(map(tuple, read_loaded_rows(spark, tables).collect()))
    assert load_result_files(lines, tables) is None
    assert sorted(map(tuple, read_loaded_rows(spark, tables).collect())) == first
    # A batch whose rows were written but never committed (a crash before the
    # manifest write) stays invisible.
    orphan = read_loaded_rows(spark, tables).limit(1).withColumns(
        {"line": F.lit(None).cast("string"), "batch": F.lit("never-committed"), "reason": F.lit(None).cast("string")})
    orphan.write.mode("append").partitionBy("batch", "reason").parquet(tables.lines)
    assert sorted(map(tuple, read_loaded_rows(spark, tables).collect())) == first
    # New files are loaded on the next run.
    more = _lines(spark, {"e.csv": [CSV_HEADER, GOOD]})
    load_result_files(lines.unionByName(more), tables)
    assert read_loaded_rows(spark, tables).count() == len(first) + 1
    assert read_refused_lines(spark, tables).count() == 7


def test_inferred_read_types_and_quoting(spark, scratch_dir):
    from pacekit.plans.ingest import read_inferred

    # Made-up landed file for the test: two valid lines, one malformed line that is left out.
    files = {"e.csv": [CSV_HEADER, GOOD, GOOD.replace("11.111", "9.5"), SHORT]}
    df = read_inferred(spark, _lines(spark, files), os.path.join(scratch_dir, "staged"))
    types = dict(df.dtypes)
    assert types["event_year"] == "int"
    assert types["athlete_avg_speed"] == "double"
    assert types["event_name"] == "string"
    rows = sorted(df.collect(), key=lambda r: r["athlete_avg_speed"])
    assert [r["athlete_avg_speed"] for r in rows] == [9.5, 11.111]
    assert rows[0]["event_name"] == 'Trail, the "Big" One (GER)'
    assert rows[0]["athlete_club"] == 'Club "A", B'
