"""Bring the results table up to date with postings and withdrawals from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.operators.lookup import attach, sized_for_broadcast, stage
from pacekit.schema import ATHLETE, RESULT_COLUMNS

IDENTITY = ["event_name", "event_year", ATHLETE]


#: Bits for each changed identity. More bits take more room, but fewer unchanged results share one with a change.
BITS_EACH = 16


def without_changed(results: DataFrame, changed: DataFrame) -> DataFrame:
    """The results whose identity isn't among the written identities ``changed``.

    If these are too many to send to every task, one bit for each of their hashes is sent instead. A result
    whose bit isn't set has no change and stays where it lies; only the others are compared exactly.
    """
    changed, few = sized_for_broadcast(changed, materialized=True)
    if few:
        return attach(results, changed, IDENTITY, how="left_anti", null_safe=True, materialized=True, small=True)
    slots = changed.count() * BITS_EACH
    slot = F.pmod(F.xxhash64(*[F.col(c).cast("string") for c in IDENTITY]), F.lit(slots))
    part, place = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    bits = changed.groupBy(part.alias("__part")).agg(F.bitmap_construct_agg(place).alias("__bits"))
    marked = attach(results.withColumn("__part", part), bits, ["__part"], how="left")
    byte = F.conv(F.hex(F.substring("__bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    may_differ = F.coalesce(F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))
    unchanged, others = (marked.where(x).select(*results.columns) for x in (~may_differ, may_differ))
    return unchanged.unionByName(attach(
        others, changed, IDENTITY, how="left_anti", null_safe=True, materialized=True, small=False))


def merge_result_changes(results: DataFrame, postings: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """The results after the latest change of each athlete in each edition.

    The latest change decides whether the athlete's results there are replaced by
    the posting or removed. At one instant a withdrawal beats a posting, and a
    larger posting id a smaller one. Changes without an athlete are ignored.
    Only the latest time and id are compared in any order, so neither the order of
    arrival nor a second run changes the outcome.

    Changes are reduced to one per identity before they meet the results. When they
    are few, the results are filtered where they lie and never shuffled. Otherwise only those
    results are shuffled that may have a change.
    """
    row = F.struct(*RESULT_COLUMNS)
    posted = postings.select(*IDENTITY, F.struct(
        "received_at", F.lit(False).alias("withdrawn"), "posting_id", row.alias("row")).alias("change"))
    withdrawn = withdrawals.select(*IDENTITY, F.struct(
        "received_at", F.lit(True).alias("withdrawn"), F.lit(None).cast("long").alias("posting_id"),
        F.lit(None).cast(postings.select(row.alias("row")).schema["row"].dataType).alias("row")).alias("change"))
    latest = stage(posted.union(withdrawn).where(F.col(ATHLETE).isNotNull()).groupBy(*IDENTITY).agg(
        F.max("change").alias("change")), "latest_changes")
    kept = without_changed(results, latest.select(*IDENTITY))
    new = latest.where("NOT change.withdrawn").select("change.posting_id", "change.row.*")
    return kept.select("result_id", F.lit(None).cast("long").alias("posting_id"), *RESULT_COLUMNS).unionByName(
        new.withColumn("result_id", F.lit(None).cast("long")))


_COLUMNS = ", ".join(RESULT_COLUMNS)

# Reference SQL (DuckDB): the results table after all changes.
MERGE_RESULT_CHANGES_SQL = f"""
WITH c AS (
  SELECT received_at, 0 AS withdrawn, posting_id, {_COLUMNS} FROM result_feed
  UNION ALL BY NAME
  SELECT received_at, 1 AS withdrawn, event_name, event_year, athlete_id FROM result_withdrawals),
l AS (SELECT * FROM c WHERE athlete_id IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY event_name, event_year, athlete_id ORDER BY received_at DESC, withdrawn DESC, posting_id DESC) = 1)
SELECT result_id, CAST(NULL AS BIGINT) AS posting_id, {_COLUMNS} FROM race_results r
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.athlete_id = r.athlete_id
  AND l.event_name IS NOT DISTINCT FROM r.event_name AND l.event_year IS NOT DISTINCT FROM r.event_year)
UNION ALL SELECT NULL, posting_id, {_COLUMNS} FROM l WHERE withdrawn = 0
"""
