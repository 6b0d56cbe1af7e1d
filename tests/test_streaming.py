"""Streaming jobs: results must not depend on batch sizes, arrival order or restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pacekit.streaming import feed
from pacekit.streaming import tables as stream_tables
from pacekit.streaming import users as stream_users
from tests.conftest import data_root


def _split_into_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` Parquet files named in arrival order."""
    key = F.monotonically_increasing_id() if order_col is None else F.col(order_col)
    numbered = df.withColumn("__part", F.pmod(F.xxhash64(key), F.lit(parts)))
    for p in range(parts):
        numbered.filter(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(
            os.path.join(folder, f"batch-{p:03d}")
        )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_feed_results_independent_of_batching_and_restart(spark, scratch_dir):
    source = spark.read.parquet(os.path.join(data_root(), "sf0.001", "result_feed.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    _split_into_files(source, landing, 4, "posting_id")
    expected = _rows(feed.latest_from_changes(feed.newest_posting(source.filter(F.col("athlete_id").isNotNull()))))

    changes = os.path.join(scratch_dir, "changes")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    # First run sees two files, one per micro-batch; the second run resumes from the checkpoint.
    first = feed.read_feed(spark, os.path.join(landing, "batch-00[01]", "*.parquet"), max_files_per_trigger=1)
    stream_tables.start_keyed(feed.latest_postings_stream(first), changes, checkpoint).awaitTermination()
    partial = spark.read.parquet(changes).select("batch_id").distinct().count()
    assert partial == 2
    everything = feed.read_feed(spark, os.path.join(landing, "batch-*", "*.parquet"), max_files_per_trigger=1)
    stream_tables.start_keyed(feed.latest_postings_stream(everything), changes, checkpoint).awaitTermination()
    got = _rows(feed.latest_from_changes(spark.read.parquet(changes)))
    assert got == expected


def test_feed_ingest_drops_redeliveries_across_batches(spark, scratch_dir):
    source = spark.read.parquet(os.path.join(data_root(), "sf0.001", "result_feed.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    # Copies of one posting land in different files, so redeliveries cross batches.
    _split_into_files(source, landing, 3, None)
    stream = feed.distinct_postings(
        feed.read_feed(spark, os.path.join(landing, "batch-*", "*.parquet"), max_files_per_trigger=1)
    )
    table = os.path.join(scratch_dir, "table")
    stream_tables.start_append(stream, table, os.path.join(scratch_dir, "ck")).awaitTermination()
    got = spark.read.schema(feed.FEED_SCHEMA).parquet(table)
    assert got.count() == source.select("posting_id").distinct().count()
    assert _rows(got) == _rows(source.distinct())


def test_user_upsert_independent_of_arrival_order(spark, scratch_dir):
    records = spark.read.parquet(os.path.join(data_root(), "sf0.001", "user_records.parquet"))
    results = []
    for order, name in (("record_id", "asc"), ("email", "other")):
        landing = os.path.join(scratch_dir, name)
        _split_into_files(records, landing, 3, order)
        stream = stream_users.read_user_records(spark, os.path.join(landing, "batch-*", "*.parquet"), 1)
        changes = os.path.join(scratch_dir, name + "-changes")
        stream_tables.start_keyed(
            stream_users.current_users_stream(stream), changes, os.path.join(scratch_dir, name + "-ck")
        ).awaitTermination()
        results.append(_rows(stream_users.current_users(spark.read.parquet(changes))))
    assert results[0] == results[1]
    assert len(results[0]) == records.filter(F.col("user_id").isNotNull()).select("user_id").distinct().count()


def test_changes_of_many_batches_survive_a_restart_and_a_replay(spark, scratch_dir):
    source = spark.read.parquet(os.path.join(data_root(), "sf0.001", "result_feed.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    _split_into_files(source, landing, 7, "posting_id")
    expected = _rows(feed.latest_from_changes(feed.newest_posting(source.filter(F.col("athlete_id").isNotNull()))))

    changes = os.path.join(scratch_dir, "changes")
    # Batches 0-4, a restart, then batches 5 and 6.
    for pattern in ("batch-00[0-4]", "batch-*"):
        stream = feed.read_feed(spark, os.path.join(landing, pattern, "*.parquet"), max_files_per_trigger=1)
        stream_tables.start_keyed(feed.latest_postings_stream(stream), changes, os.path.join(scratch_dir, "ck")).awaitTermination()
    written = stream_tables.read_changes(spark, changes)
    assert written.select("batch_id").distinct().count() == 7
    assert _rows(feed.latest_from_changes(written)) == expected
    stream_tables.append_changes(changes)(written.where("batch_id = 6").drop("batch_id"), 6)
    assert _rows(feed.latest_from_changes(stream_tables.read_changes(spark, changes))) == expected


def test_leaderboard_with_a_replayed_batch(spark, scratch_dir):
    source = spark.read.parquet(os.path.join(data_root(), "sf0.001", "result_feed.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    _split_into_files(source, landing, 4, "posting_id")
    expected = _rows(feed.leaderboard(feed.latest_from_changes(
        feed.newest_posting(source.filter(F.col("athlete_id").isNotNull()))
    )))

    latest, board = os.path.join(scratch_dir, "latest"), os.path.join(scratch_dir, "board")
    stream = feed.read_feed(spark, os.path.join(landing, "batch-*", "*.parquet"), max_files_per_trigger=1)
    update = feed.leaderboard_updater(latest, board)
    (
        feed.latest_postings_stream(stream).writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(scratch_dir, "checkpoint"))
        .foreachBatch(update).trigger(availableNow=True).start().awaitTermination()
    )
    assert _rows(feed.current_leaderboard(stream_tables.read_changes(spark, board))) == expected

    # Replay the last batch (3), as after a failure before its commit: rows are appended
    # again, and the leaderboard stays the same.
    last = spark.read.parquet(latest).filter(F.col("batch_id") == 3).drop("batch_id")
    update(last, 3)
    assert _rows(feed.current_leaderboard(stream_tables.read_changes(spark, board))) == expected


def test_keyed_stream_jobs_on_a_first_run_without_files(spark, scratch_dir):
    from pacekit import jobs

    empty = os.path.join(scratch_dir, "no_tables")
    os.makedirs(empty)
    full = os.path.join(data_root(), "sf0.001")
    for name in ("latest_feed_results", "stream_category_means", "stream_hourly_postings",
                 "stream_athlete_bests", "stream_event_leaderboard", "upsert_current_users"):
        job = getattr(jobs, name)
        got = job(spark, empty)
        assert got.count() == 0, name
        assert got.dtypes == job(spark, full).dtypes, name
