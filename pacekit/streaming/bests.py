"""Report the postings in which an athlete beats their best speed so far at a distance.

Postings are read as a stream into a table that holds each of them once. What counts as
earlier is decided by the times in the postings, not by when they were read, so a late
posting can take back an alert or give a new one, and the alerts are the same
however the feed was cut into batches or interrupted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekit.operators.lookup import attach
from pacekit.plans import sql_parts
from pacekit.plans.results import with_speed
from pacekit.schema import ATHLETE, SPEED

COURSE = [ATHLETE, "event_distance"]


def personal_best_alerts(postings: DataFrame, results: DataFrame) -> DataFrame:
    """Postings faster than every earlier speed of their athlete at their distance.

    Earlier are all ``results``, and the postings received before. An athlete's
    postings are reduced to the best of each day first, then ordered within a day only, so
    an id that many people share doesn't put all its postings into one task.
    """
    typed = with_speed(postings).dropna(subset=[*COURSE, SPEED]).withColumn(
        "day", F.floor(F.unix_micros("received_at") / 86_400_000_000))
    before = (Window.unboundedPreceding, -1)
    days = typed.groupBy(*COURSE, "day").agg(F.max(SPEED).alias("best")).select(*COURSE, "day", F.max("best").over(
        Window.partitionBy(*COURSE).orderBy("day").rowsBetween(*before)).alias("earlier_days"))
    past = with_speed(results.select(*COURSE, SPEED)).dropna().groupBy(*COURSE).agg(F.max(SPEED).alias("past"))
    same_day = F.max(SPEED).over(Window.partitionBy(*COURSE, "day").orderBy("received_at", "posting_id").rowsBetween(*before))
    rows = attach(typed.withColumn("same_day", same_day), days, [*COURSE, "day"])
    rows = attach(rows, past, COURSE, how="left").withColumn("previous_best", F.greatest("past", "earlier_days", "same_day"))
    return rows.where(F.col(SPEED) > F.col("previous_best")).select(
        "posting_id", "received_at", ATHLETE, "event_name", "event_year", "event_distance", SPEED, "previous_best")


# Reference SQL (DuckDB): every posting against all earlier speeds.
PERSONAL_BEST_ALERTS_SQL = f"""
WITH p AS (SELECT DISTINCT posting_id, received_at, athlete_id, event_name, event_year, event_distance, {sql_parts.SPEED} AS speed
           FROM result_feed),
r AS (SELECT athlete_id, event_distance, max(athlete_avg_speed) AS best FROM ({sql_parts.SPEED_RESULTS}) GROUP BY ALL),
b AS (SELECT p.*, greatest(r.best, max(p.speed) OVER (PARTITION BY p.athlete_id, p.event_distance
             ORDER BY p.received_at, p.posting_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS previous_best
      FROM p LEFT JOIN r USING (athlete_id, event_distance))
SELECT posting_id, received_at, athlete_id, event_name, event_year, event_distance, speed AS athlete_avg_speed, previous_best
FROM b WHERE speed > previous_best AND athlete_id IS NOT NULL AND event_distance IS NOT NULL
"""
