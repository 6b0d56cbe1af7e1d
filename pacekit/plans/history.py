"""Athlete histories: running event counts, previous speeds, running means, pivots.

An athlete's results are ordered by event year (NULL first) and then by
result_id, which makes the order total. Results of all NULL athlete ids form
one athlete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekit.operators.history import history
from pacekit.operators.lookup import attach
from pacekit.plans.results import with_speed
from pacekit.schema import ATHLETE, SPEED
from pacekit.plans import sql_parts

DEFAULT_YEARS = tuple(range(1985, 2025))


def cumulative_events(raw: DataFrame) -> DataFrame:
    rows = raw.select("result_id", ATHLETE, "event_year", "event_name")
    out = history(rows, ATHLETE, "event_year", "result_id", counted="event_name",
                  running_count="cumulative_events")
    return out.select("result_id", ATHLETE, "event_year", "cumulative_events")


def previous_speed(raw: DataFrame) -> DataFrame:
    rows = with_speed(raw.select("result_id", ATHLETE, "event_year", SPEED))
    out = history(rows, ATHLETE, "event_year", "result_id", value=SPEED,
                  previous="prev_speed", change="speed_improvement")
    return out.select("result_id", ATHLETE, "event_year", SPEED, "prev_speed", "speed_improvement")


def running_mean_speed(raw: DataFrame) -> DataFrame:
    rows = with_speed(raw.select("result_id", ATHLETE, "event_year", SPEED))
    out = history(rows, ATHLETE, "event_year", "result_id", value=SPEED, running_mean="speed_ema")
    return out.select("result_id", ATHLETE, "event_year", "speed_ema")


def athlete_history(raw: DataFrame) -> DataFrame:
    rows = with_speed(raw.select("result_id", ATHLETE, "event_year", "event_name", SPEED))
    out = history(rows, ATHLETE, "event_year", "result_id", value=SPEED, counted="event_name",
                  running_count="cumulative_events", previous="prev_speed",
                  change="speed_improvement", running_mean="speed_ema")
    return out.select("result_id", ATHLETE, "event_year", SPEED, "cumulative_events",
                      "prev_speed", "speed_improvement", "speed_ema")


def year_column(year) -> str:
    return "y_null" if year is None else f"y{year}"


def periods_of(df: DataFrame, period: str) -> list:
    """The distinct periods of ``df`` in order, NULL first; for periods that are few, such as years."""
    found = [r[0] for r in df.select(period).distinct().collect()]
    return sorted(found, key=lambda p: (p is not None, p or 0))


def pivot_mean(typed: DataFrame, entity: str, period: str, value: str, periods: Sequence | None = None) -> DataFrame:
    """Mean of ``value`` per entity, one column per period.

    With ``periods`` given, the schema does not depend on the data: rows of other
    periods feed no column, but their entity still gets a row (of NULLs). Without,
    every period found in the data gets a column.
    """
    periods = periods_of(typed, period) if periods is None else list(periods)
    # An entity's few means are brought together before they are laid out, so no task holds wide rows of all entities.
    means = typed.groupBy(entity, period).agg(F.avg(value).alias("__mean")).repartition(entity)
    return means.groupBy(entity).agg(*[
        F.max(F.when(F.col(period).eqNullSafe(F.lit(p)), F.col("__mean"))).alias(year_column(p)) for p in periods])


def athlete_year_pivot(raw: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    typed = with_speed(raw.select(ATHLETE, "event_year", SPEED))
    return pivot_mean(typed, ATHLETE, "event_year", SPEED, years)


def results_with_year_pivot(raw: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    typed = with_speed(raw.select("result_id", ATHLETE, "event_year", SPEED)).filter(F.col(ATHLETE).isNotNull())
    wide = pivot_mean(typed, ATHLETE, "event_year", SPEED, years)
    return attach(typed.select("result_id", ATHLETE), wide, [ATHLETE])


def athlete_yearly_change(raw: DataFrame) -> DataFrame:
    """Mean speed per (athlete, year) and its change from the athlete's previous year."""
    typed = with_speed(raw.select(ATHLETE, "event_year", SPEED)).filter(
        F.col(ATHLETE).isNotNull() & F.col("event_year").isNotNull()
    )
    yearly = typed.groupBy(ATHLETE, "event_year").agg(F.avg(SPEED).alias("mean_speed"))
    w = Window.partitionBy(ATHLETE).orderBy("event_year")
    return yearly.select(
        ATHLETE,
        "event_year",
        "mean_speed",
        F.lag("event_year").over(w).alias("prev_year"),
        F.lag("mean_speed").over(w).alias("prev_mean_speed"),
    ).withColumn("change", F.col("mean_speed") - F.col("prev_mean_speed"))


_ORDER = "PARTITION BY athlete_id ORDER BY event_year ASC NULLS FIRST, result_id ASC"
_YEAR_RANGE = (
    "PARTITION BY athlete_id ORDER BY event_year ASC NULLS FIRST "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
)

# Reference SQL (DuckDB): running count of named events per athlete.
CUMULATIVE_EVENTS_SQL = f"""
SELECT result_id, athlete_id, event_year,
       count(event_name) OVER ({_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_events
FROM race_results
"""

# Reference SQL (DuckDB): previous speed and change per athlete.
PREVIOUS_SPEED_SQL = f"""
SELECT result_id, athlete_id, event_year, athlete_avg_speed,
       lag(athlete_avg_speed) OVER ({_ORDER}) AS prev_speed,
       athlete_avg_speed - lag(athlete_avg_speed) OVER ({_ORDER}) AS speed_improvement
FROM ({sql_parts.SPEED_RESULTS})
"""

# Reference SQL (DuckDB): plain running mean speed per athlete, by year.
RUNNING_MEAN_SPEED_SQL = f"""
SELECT result_id, athlete_id, event_year, avg(athlete_avg_speed) OVER ({_YEAR_RANGE}) AS speed_ema
FROM ({sql_parts.SPEED_RESULTS})
"""

# Reference SQL (DuckDB): the whole athlete history.
ATHLETE_HISTORY_SQL = f"""
SELECT result_id, athlete_id, event_year, athlete_avg_speed,
       count(event_name) OVER ({_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_events,
       lag(athlete_avg_speed) OVER ({_ORDER}) AS prev_speed,
       athlete_avg_speed - lag(athlete_avg_speed) OVER ({_ORDER}) AS speed_improvement,
       avg(athlete_avg_speed) OVER ({_YEAR_RANGE}) AS speed_ema
FROM ({sql_parts.SPEED_RESULTS})
"""

_YEAR_MEANS = ", ".join(
    f"avg(athlete_avg_speed) FILTER (WHERE event_year = {y}) AS y{y}" for y in DEFAULT_YEARS
)

# Reference SQL (DuckDB): mean speed per athlete and year, one column per year 1985-2024.
ATHLETE_YEAR_PIVOT_SQL = f"""
SELECT athlete_id, {_YEAR_MEANS} FROM ({sql_parts.SPEED_RESULTS}) GROUP BY athlete_id
"""

# Reference SQL (DuckDB): the year pivot attached to each result with an athlete.
RESULTS_WITH_YEAR_PIVOT_SQL = f"""
SELECT r.result_id, p.* FROM race_results r
JOIN ({ATHLETE_YEAR_PIVOT_SQL}) p ON r.athlete_id = p.athlete_id
"""

# Reference SQL (DuckDB): yearly mean speed and change from the previous active year.
ATHLETE_YEARLY_CHANGE_SQL = f"""
WITH y AS (SELECT athlete_id, event_year, avg(athlete_avg_speed) AS mean_speed
           FROM ({sql_parts.SPEED_RESULTS})
           WHERE athlete_id IS NOT NULL AND event_year IS NOT NULL GROUP BY ALL)
SELECT athlete_id, event_year, mean_speed,
       lag(event_year) OVER (PARTITION BY athlete_id ORDER BY event_year) AS prev_year,
       lag(mean_speed) OVER (PARTITION BY athlete_id ORDER BY event_year) AS prev_mean_speed,
       mean_speed - lag(mean_speed) OVER (PARTITION BY athlete_id ORDER BY event_year) AS change
FROM y
"""
