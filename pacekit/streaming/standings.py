"""Official standings: the feed's current results without those that were withdrawn.

Postings and withdrawals are read as two streams into one keyed state, which
holds the latest posting and the latest withdrawal of each athlete in each
edition. Whichever of the two came last decides, so late, repeated and early rows
need no special care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit.functions import speed_from_text
from pacekit.operators.ranking import rank_within
from pacekit.plans import sql_parts
from pacekit.schema import ATHLETE, EDITION, SPEED
from pacekit.streaming.feed import IDENTITY

WITHDRAWAL_SCHEMA = (
    "withdrawal_id long, received_at timestamp, event_name string, event_year int, athlete_id string, reason string")


def read_withdrawals(spark: SparkSession, path: str) -> DataFrame:
    """Withdrawals as a stream of Parquet files under ``path`` (a folder or a glob)."""
    return spark.readStream.schema(WITHDRAWAL_SCHEMA).parquet(path)


def result_states(postings: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Per edition and athlete: the latest ``posting`` and the latest ``withdrawal``, either of which can be NULL."""
    posting = F.struct("received_at", "posting_id", SPEED)
    withdrawal = F.struct("received_at", "withdrawal_id", "reason")
    missing = {side: F.lit(None).cast(df.select(value.alias("v")).schema["v"].dataType).alias(side)
               for side, df, value in (("posting", postings, posting), ("withdrawal", withdrawals, withdrawal))}
    both = postings.select(*IDENTITY, posting.alias("posting"), missing["withdrawal"]).union(
        withdrawals.select(*IDENTITY, missing["posting"], withdrawal.alias("withdrawal")))
    return both.where(F.col(ATHLETE).isNotNull()).groupBy(*IDENTITY).agg(
        F.max("posting").alias("posting"), F.max("withdrawal").alias("withdrawal"))


def _posted(states: DataFrame) -> DataFrame:
    gone = F.coalesce(F.col("withdrawal.received_at") >= F.col("posting.received_at"), F.lit(False))
    return states.where("posting IS NOT NULL").withColumn("withdrawn", gone)


def withdrawn_results(states: DataFrame) -> DataFrame:
    """The results that are withdrawn now, with the time and the reason."""
    return _posted(states).where("withdrawn").select(
        "posting.posting_id", *IDENTITY, F.col("withdrawal.received_at").alias("withdrawn_at"), "withdrawal.reason")


def standings(states: DataFrame) -> DataFrame:
    """Place of every result that is not withdrawn, and the place it had if none were."""
    posted = _posted(states).select(
        "posting.posting_id", *EDITION, ATHLETE, speed_from_text(f"posting.{SPEED}").alias(SPEED), "withdrawn")
    before = rank_within(posted, EDITION, SPEED, "place_before").where("NOT withdrawn")
    return rank_within(before, EDITION, SPEED, "place").select(
        "posting_id", *EDITION, ATHLETE, SPEED, "place", "place_before")


# Reference SQL (DuckDB): places without and with the withdrawn results.
OFFICIAL_STANDINGS_SQL = f"""
WITH p AS (
  SELECT posting_id, received_at, event_name, event_year, athlete_id, {sql_parts.SPEED} AS athlete_avg_speed
  FROM result_feed WHERE athlete_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_name, event_year, athlete_id
                             ORDER BY received_at DESC, posting_id DESC) = 1),
b AS (SELECT *, {sql_parts.EDITION_RANK} AS place_before FROM p),
k AS (SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM result_withdrawals w
        WHERE w.athlete_id = b.athlete_id AND w.event_name IS NOT DISTINCT FROM b.event_name
        AND w.event_year IS NOT DISTINCT FROM b.event_year AND w.received_at >= b.received_at))
SELECT posting_id, event_name, event_year, athlete_id, athlete_avg_speed, {sql_parts.EDITION_RANK} AS place, place_before
FROM k
"""
