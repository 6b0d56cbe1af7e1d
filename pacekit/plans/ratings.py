"""Rate athletes by whom they beat, year after year.

Ratings are Elo ratings for races of many. An athlete's score in an edition is the share
of the others that they beat. It is compared with what their rating let expect against the
others' mean rating, and the rating moves by the difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekit.operators.lookup import attach, sized_for_broadcast, stage
from pacekit.plans.results import NUMBERED_EDITION, with_event_numbers, with_speed
from pacekit.schema import ATHLETE, EDITION, SPEED
from pacekit.settings import fresh_location

START = 1500.0
STEP = 32.0


def edition_scores(numbered: DataFrame) -> DataFrame:
    """Each athlete once per edition, with its number of athletes and the share of the others they beat.

    Equally fast ones count half. Places come from the counts of each speed, so a large edition isn't ordered row by row.
    """
    best = stage(numbered.groupBy(ATHLETE, *NUMBERED_EDITION).agg(F.max(SPEED).alias(SPEED)), "edition_bests")
    edition = Window.partitionBy(*NUMBERED_EDITION)
    slower = F.coalesce(F.sum("equal").over(edition.orderBy(SPEED).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    speeds = best.groupBy(*NUMBERED_EDITION, SPEED).agg(F.count(F.lit(1)).alias("equal")).select(
        *NUMBERED_EDITION, SPEED, "equal", slower.alias("slower"), F.sum("equal").over(edition).alias("athletes"))
    share = (F.col("slower") + (F.col("equal") - 1) / 2) / F.nullif(F.col("athletes") - 1, F.lit(0))
    return attach(best, speeds.select(*NUMBERED_EDITION, SPEED, "athletes", share.alias("share")), [*NUMBERED_EDITION, SPEED]).drop(SPEED)


def athlete_rating_history(raw: DataFrame) -> DataFrame:
    """Every athlete's editions and rating in each year they raced.

    Years depend on each other, so they are taken in turn. A year reads only its own editions
    and the ratings of the athletes who race in it: each rating is filed under the year it is needed next.
    An athlete's editions of a year are one row, which is all that has to be brought to their rating.
    """
    spark = raw.sparkSession
    numbered, events = with_event_numbers(with_speed(raw.select(ATHLETE, *EDITION, SPEED)).dropna(), raw)
    _, few_events = sized_for_broadcast(events, materialized=True)
    seasons = edition_scores(numbered).repartition(ATHLETE).groupBy(ATHLETE, "event_year").agg(
        F.collect_list(F.struct("event", "athletes", "share")).alias("raced"))
    seasons = stage(seasons.withColumn("next_year", F.lead("event_year").over(
        Window.partitionBy(ATHLETE).orderBy("event_year"))).sort("event_year"), "seasons")
    years = [r[0] for r in seasons.select("event_year").distinct().orderBy("event_year").collect()]
    path = fresh_location(spark, "stages", "ratings")
    schema = "athlete_id string, event_year int, editions long, rating double, next_year int"
    known = spark.createDataFrame([], schema)
    for year in years:
        before = known.where(F.col("next_year") == year).select(ATHLETE, "rating")
        rows = seasons.where(F.col("event_year") == year).join(before, ATHLETE, "left").select(
            ATHLETE, "event_year", "next_year", F.coalesce("rating", F.lit(START)).alias("rating"), F.inline("raced"))
        totals = rows.groupBy("event").agg(F.sum("rating").alias("total"))
        others = (F.col("total") - F.col("rating")) / F.nullif(F.col("athletes") - 1, F.lit(0))
        expected = 1 / (1 + F.pow(F.lit(10.0), (others - F.col("rating")) / 400))
        gain = F.coalesce(STEP * (F.col("share") - expected), F.lit(0.0))  # an athlete alone gains nothing
        rated = attach(rows, totals, ["event"], materialized=True, small=few_events).groupBy(ATHLETE, "event_year", "next_year").agg(
            F.count(F.lit(1)).alias("editions"), (F.first("rating") + F.sum(gain)).alias("rating"))
        # Few files for each coming year, however many tasks rated its athletes.
        rated.hint("rebalance", "next_year").write.mode("append").partitionBy("next_year").parquet(path)
        known = spark.read.schema(schema).parquet(path)
    return known.drop("next_year")
