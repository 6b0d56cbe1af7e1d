"""Loading jobs that keep a target folder go on where the last run stopped."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pacekit import jobs
from tests.conftest import data_root

CASES = {
    "feed_ingest": (jobs.feed_ingest, "result_feed", "posting_id", {"posting_id"}),
    "upsert_current_users": (jobs.upsert_current_users, "user_records", "record_id", {"user_id"}),
    "ingest_result_files": (jobs.ingest_result_files, "result_lines", "file_name", {"file_name", "line_no"}),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_runs_with_one_target_lose_and_repeat_nothing(spark, scratch_dir, name):
    job, table, split_by, keys = CASES[name]
    whole = os.path.join(data_root(), "sf0.001")
    rows = spark.read.parquet(f"{whole}/{table}.parquet")
    second = F.pmod(F.xxhash64(split_by), F.lit(2)) == 1
    landed = os.path.join(scratch_dir, "landed")
    streamed = table != "result_lines"
    target = os.path.join(scratch_dir, "target")

    def land(part, number):
        path = f"{landed}/{table}{number if streamed else ''}.parquet"
        part.coalesce(1).write.mode("append").parquet(path)

    land(rows.where(~second), 1)
    first = job(spark, landed, target=target).count()
    assert job(spark, landed, target=target).count() == first
    land(rows.where(second), 2)
    got = job(spark, landed, target=target)
    expected = job(spark, whole)
    assert first < got.count() == expected.count() == got.select(*keys).distinct().count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
