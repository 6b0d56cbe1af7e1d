"""Event ranks, podiums and winners.

A podium is a result ranked 3 or better within its event edition; ties share a
rank, so an edition can have more than three podium results, and results
without a speed count when their rank is within 3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekit.operators.lookup import attach
from pacekit.operators.ranking import rank_within, top_k_with_ties
from pacekit.plans.results import with_speed
from pacekit.schema import ATHLETE, EDITION, SPEED
from pacekit.plans import sql_parts


def event_ranks(raw: DataFrame) -> DataFrame:
    """Every result's rank within its edition, fastest first, ties sharing a rank."""
    typed = with_speed(raw.select("result_id", *EDITION, SPEED))
    return rank_within(typed, EDITION, SPEED, "rank_in_event").select(
        "result_id", "event_name", "event_year", SPEED, "rank_in_event"
    )


def podium_rows(raw: DataFrame, extra=(), k: int = 3) -> DataFrame:
    """Results ranked <= k within their edition, ties included."""
    typed = with_speed(raw.select(*dict.fromkeys(["result_id", *EDITION, SPEED, ATHLETE, *extra])))
    return top_k_with_ties(typed, EDITION, SPEED, k, "rank_in_event")


def event_podiums(raw: DataFrame) -> DataFrame:
    return podium_rows(raw).select("result_id", "event_name", "event_year", ATHLETE, SPEED, "rank_in_event")


def event_winners(raw: DataFrame) -> DataFrame:
    """Results whose speed equals the best speed of their edition (ties all win)."""
    typed = with_speed(raw.select("result_id", *EDITION, ATHLETE, "athlete_gender", "athlete_country", SPEED))
    best = typed.groupBy(*EDITION).agg(F.max(SPEED).alias(SPEED)).filter(F.col(SPEED).isNotNull())
    winners = attach(typed.filter(F.col(SPEED).isNotNull()), best, EDITION + [SPEED], null_safe=True)
    return winners.select("result_id", "event_name", "event_year", ATHLETE,
                          "athlete_gender", "athlete_country", SPEED)


def podium_summary(raw: DataFrame) -> DataFrame:
    """Per athlete (NULL ids one group): podium count and sorted podium event names."""
    return podium_rows(raw).groupBy(ATHLETE).agg(
        F.count(F.lit(1)).alias("top_3_finishes"),
        F.sort_array(F.collect_list("event_name")).alias("top_events"),
    )


def results_with_podiums(raw: DataFrame) -> DataFrame:
    """Every result with its athlete's podium count and events; NULL when none."""
    summary = podium_summary(raw).filter(F.col(ATHLETE).isNotNull())
    rows = raw.select("result_id", ATHLETE)
    return attach(rows, summary, [ATHLETE], how="left")


def most_podiums(raw: DataFrame, n: int = 100) -> DataFrame:
    """The n athletes with most podium results, by count then athlete id."""
    counts = (
        podium_rows(raw)
        .filter(F.col(ATHLETE).isNotNull())
        .groupBy(ATHLETE)
        .agg(F.count(F.lit(1)).alias("top_3_finishes"))
    )
    order = [F.col("top_3_finishes").desc(), F.col(ATHLETE).asc()]
    top = counts.orderBy(*order).limit(n)
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(position.alias("position"), ATHLETE, "top_3_finishes")


def country_podium_counts(raw: DataFrame) -> DataFrame:
    """Per non-NULL country: podium results and wins (rank 1 with a speed)."""
    podiums = podium_rows(raw, extra=["athlete_country"]).filter(F.col("athlete_country").isNotNull())
    win = (F.col("rank_in_event") == 1) & F.col(SPEED).isNotNull()
    return podiums.groupBy("athlete_country").agg(
        F.count(F.lit(1)).alias("podiums"),
        F.count(F.when(win, 1)).alias("wins"),
    )


_RANKED = f"""
SELECT *, {sql_parts.EDITION_RANK} AS rank_in_event FROM ({sql_parts.SPEED_RESULTS})
"""

# Reference SQL (DuckDB): rank of every result in its edition.
EVENT_RANKS_SQL = f"""
SELECT result_id, event_name, event_year, athlete_avg_speed, rank_in_event FROM ({_RANKED})
"""

# Reference SQL (DuckDB): podium results of every edition.
EVENT_PODIUMS_SQL = f"""
SELECT result_id, event_name, event_year, athlete_id, athlete_avg_speed, rank_in_event
FROM ({_RANKED}) WHERE rank_in_event <= 3
"""

# Reference SQL (DuckDB): winners of every edition.
EVENT_WINNERS_SQL = f"""
SELECT result_id, event_name, event_year, athlete_id, athlete_gender, athlete_country, athlete_avg_speed
FROM (SELECT *, max(athlete_avg_speed) OVER (PARTITION BY event_name, event_year) AS best
      FROM ({sql_parts.SPEED_RESULTS}))
WHERE athlete_avg_speed IS NOT NULL AND athlete_avg_speed = best
"""

# Reference SQL (DuckDB): podium count and sorted podium events per athlete.
PODIUM_SUMMARY_SQL = f"""
SELECT athlete_id, count(*) AS top_3_finishes,
       coalesce(list_sort(list(event_name) FILTER (WHERE event_name IS NOT NULL)), []) AS top_events
FROM ({_RANKED}) WHERE rank_in_event <= 3 GROUP BY athlete_id
"""

# Reference SQL (DuckDB): podium summary attached to every result.
RESULTS_WITH_PODIUMS_SQL = f"""
SELECT r.result_id, r.athlete_id, p.top_3_finishes, p.top_events
FROM race_results r LEFT JOIN ({PODIUM_SUMMARY_SQL}) p ON r.athlete_id = p.athlete_id
"""

# Reference SQL (DuckDB): the 100 athletes with most podium results.
MOST_PODIUMS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY top_3_finishes DESC, athlete_id ASC) AS INTEGER) AS position,
         athlete_id, top_3_finishes
  FROM (SELECT athlete_id, count(*) AS top_3_finishes FROM ({_RANKED})
        WHERE rank_in_event <= 3 AND athlete_id IS NOT NULL GROUP BY athlete_id))
WHERE position <= 100
"""

# Reference SQL (DuckDB): podium places and wins per country.
COUNTRY_PODIUM_COUNTS_SQL = f"""
SELECT athlete_country, count(*) AS podiums,
       count(*) FILTER (WHERE rank_in_event = 1 AND athlete_avg_speed IS NOT NULL) AS wins
FROM ({_RANKED}) WHERE rank_in_event <= 3 AND athlete_country IS NOT NULL GROUP BY athlete_country
"""
