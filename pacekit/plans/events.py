"""How events develop over the years, and which ones share their athletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekit.operators.lookup import attach, sized_for_broadcast, stage
from pacekit.plans import sql_parts
from pacekit.plans.history import periods_of, pivot_mean
from pacekit.plans.results import with_speed
from pacekit.schema import ATHLETE, SPEED

COURSE = ["event_name", "event_distance", "athlete_gender"]


def event_year_matrix(raw: DataFrame) -> DataFrame:
    """Mean speed of every named event, one column for each year that the data holds."""
    typed = with_speed(raw.select("event_name", "event_year", SPEED)).where("event_name IS NOT NULL")
    years = periods_of(typed.where("event_year IS NOT NULL"), "event_year")
    return pivot_mean(typed, "event_name", "event_year", SPEED, years)


def course_record_history(raw: DataFrame) -> DataFrame:
    """Every year in which a course's record fell, with the speed and who ran it.

    Rows are first reduced to the best speed of each course and year; records are
    then read off these few rows, and only results that equal one are looked at
    again for their athletes.
    """
    typed = with_speed(raw.select(*COURSE, "event_year", SPEED, ATHLETE)).withColumn(
        "athlete_gender", F.upper("athlete_gender")).dropna(subset=[*COURSE, "event_year", SPEED])
    by_year = Window.partitionBy(*COURSE).orderBy("event_year")
    best = typed.groupBy(*COURSE, "event_year").agg(F.max(SPEED).alias(SPEED)).withColumn(
        "previous_record", F.max(SPEED).over(by_year.rowsBetween(Window.unboundedPreceding, -1)))
    records = best.where(F.col("previous_record").isNull() | (F.col(SPEED) > F.col("previous_record"))).withColumn(
        "broken_in", F.lead("event_year").over(by_year))
    key = [*COURSE, "event_year", SPEED]
    return attach(typed, records, key).groupBy(*key, "previous_record", "broken_in").agg(
        F.sort_array(F.collect_set(ATHLETE)).alias("holders")).select(
        *COURSE, "event_year", F.col(SPEED).alias("record_speed"), "previous_record", "broken_in", "holders")


def related_events(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` events that share most of each event's athletes, relative to the athletes of either.

    Athletes who ran the same set of events count as one with a weight, and those
    with a single event drop out, before events are paired. An athlete's pairs are
    at most the pairs of events, which the comparison has to hold anyway.
    Events are paired by number, which takes less room than their names. Numbers follow the order of names.
    """
    entered = stage(raw.select("event_name", ATHLETE).dropna().distinct(), "entered")
    events = stage(entered.groupBy("event_name").agg(F.count(F.lit(1)).alias("athletes")).sort("event_name").withColumn(
        "event", F.monotonically_increasing_id()), "events")
    _, few = sized_for_broadcast(events, materialized=True)

    def with_event(rows: DataFrame, key: str, **columns: str) -> DataFrame:
        """Add columns of ``events``, under new names, for the event that ``key`` names."""
        found = events.select(F.col("event_name" if key == "event_name" else "event").alias(key),
                              *[F.col(c).alias(name) for name, c in columns.items()])
        return attach(rows, found, [key], materialized=True, small=few)

    sets = with_event(entered, "event_name", event="event").groupBy(ATHLETE).agg(F.sort_array(F.collect_list("event")).alias(
        "events")).where(F.size("events") > 1).groupBy("events").agg(F.count(F.lit(1)).alias("weight"))
    one = sets.select("events", "weight", F.posexplode("events").alias("at", "a"))
    pairs = one.select("a", "weight", F.explode(F.expr("slice(events, at + 2, size(events))")).alias("b"))
    shared = pairs.groupBy("a", "b").agg(F.sum("weight").alias("shared_athletes"))
    shared = with_event(with_event(shared, "a", athletes="athletes"), "b", others="athletes").withColumn(
        "similarity", F.col("shared_athletes") / (F.col("athletes") + F.col("others") - F.col("shared_athletes")))
    both = shared.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))),
                         "shared_athletes", "similarity").select("col.*", "shared_athletes", "similarity")
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    nearest = both.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return with_event(with_event(nearest, "a", event_name="event_name"), "b", related_event="event_name").select(
        "event_name", "position", "related_event", "shared_athletes", "similarity")


_T = f"(SELECT * REPLACE (upper(athlete_gender) AS athlete_gender) FROM ({sql_parts.SPEED_RESULTS}))"

# Reference SQL (DuckDB): years in which a course record fell.
COURSE_RECORD_HISTORY_SQL = f"""
WITH t AS (SELECT * FROM {_T} WHERE event_name IS NOT NULL AND event_distance IS NOT NULL
           AND athlete_gender IS NOT NULL AND event_year IS NOT NULL AND athlete_avg_speed IS NOT NULL),
r AS (SELECT event_name, event_distance, athlete_gender, event_year, max(athlete_avg_speed) AS record_speed,
             coalesce(list_sort(list(DISTINCT athlete_id) FILTER (WHERE athlete_id IS NOT NULL AND is_best)), []) AS holders
      FROM (SELECT *, athlete_avg_speed = max(athlete_avg_speed) OVER (
                PARTITION BY event_name, event_distance, athlete_gender, event_year) AS is_best FROM t)
      GROUP BY ALL),
k AS (SELECT * FROM r WHERE NOT EXISTS (
        SELECT 1 FROM r o WHERE o.event_name = r.event_name AND o.event_distance = r.event_distance
        AND o.athlete_gender = r.athlete_gender AND o.event_year < r.event_year AND o.record_speed >= r.record_speed))
SELECT event_name, event_distance, athlete_gender, event_year, record_speed,
       lag(record_speed) OVER w AS previous_record, lead(event_year) OVER w AS broken_in, holders
FROM k WINDOW w AS (PARTITION BY event_name, event_distance, athlete_gender ORDER BY event_year)
"""

# Reference SQL (DuckDB): the ten events nearest to each event by shared athletes.
RELATED_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT event_name, athlete_id FROM race_results
           WHERE event_name IS NOT NULL AND athlete_id IS NOT NULL),
n AS (SELECT event_name, count(*) AS n FROM e GROUP BY event_name),
p AS (SELECT a.event_name, b.event_name AS related_event, count(*) AS shared_athletes
      FROM e a JOIN e b ON a.athlete_id = b.athlete_id AND a.event_name <> b.event_name GROUP BY ALL),
s AS (SELECT p.*, shared_athletes / (x.n + y.n - shared_athletes) AS similarity
      FROM p JOIN n x ON x.event_name = p.event_name JOIN n y ON y.event_name = p.related_event)
SELECT event_name, CAST(position AS INTEGER) AS position, related_event, shared_athletes, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY event_name ORDER BY similarity DESC, related_event) AS position FROM s)
WHERE position <= 10
"""
