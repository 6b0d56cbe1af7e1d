"""Typing and ranking of race results.

``typed_results`` is the cleaning step every analysis starts from: it turns the
raw text columns into typed values and adds age at event and distance in km.
``ranked_results`` adds each result's rank within its event edition and its
category's mean speed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.functions import age_at_event, distance_km, int_from_double, speed_from_text
from pacekit.operators.lookup import attach, stage
from pacekit.operators.ranking import rank_within
from pacekit.schema import CATEGORY, EDITION, RESULT_COLUMNS, SPEED
from pacekit.plans import sql_parts

#: An edition whose event is given by its number.
NUMBERED_EDITION = ["event", "event_year"]


def typed_results(raw: DataFrame) -> DataFrame:
    """Speed text to float, birth year to int, plus age at event and distance in km.

    Row count and all other columns are unchanged.
    """
    return raw.withColumns(
        {
            "athlete_avg_speed": speed_from_text("athlete_avg_speed"),
            "athlete_birth_year": int_from_double("athlete_birth_year"),
            "athlete_age_at_event": age_at_event("event_year", "athlete_birth_year"),
            "event_distance_km": distance_km("event_distance"),
        }
    )


def with_speed(raw: DataFrame) -> DataFrame:
    """Only parse the speed text; the cheapest typing for speed-only analyses."""
    return raw.withColumn(SPEED, speed_from_text(SPEED))


def with_event_numbers(rows: DataFrame, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` with a number, ``event``, in place of ``event_name``, and the table of both. NULL has a number too.

    Names take most of the room in narrow rows, so jobs that move these several times move numbers instead.
    They are read from ``raw``, the results that ``rows`` come from, without the work that made ``rows``.
    """
    events = stage(raw.select("event_name").distinct().withColumn("event", F.monotonically_increasing_id()), "events")
    return attach(rows, events, ["event_name"], null_safe=True, materialized=True).drop("event_name"), events


def category_means(typed: DataFrame) -> DataFrame:
    """Mean of non-NULL speeds per (age category, gender); NULL keys are groups too."""
    return typed.groupBy(*CATEGORY).agg(F.avg(SPEED).alias("avg_speed_category"))


def edition_ranks(typed: DataFrame, out: str = "rank_in_event") -> DataFrame:
    """Every row with its rank in the edition: fastest first, NULL speeds last."""
    return rank_within(typed, EDITION, SPEED, out)


def ranked_results(raw: DataFrame, id_columns: Sequence[str] = ("result_id",)) -> DataFrame:
    """Typed results of rows with a category, ranked in their edition, with category means.

    Ranks and means are computed over all rows; the output then keeps the rows
    whose age category and gender are both present. Columns: the id columns,
    the category, the other 11 result columns, age, distance, rank and mean.
    """
    typed = typed_results(raw)
    has_category = F.col(CATEGORY[0]).isNotNull() & F.col(CATEGORY[1]).isNotNull()
    ranked = edition_ranks(typed).filter(has_category)
    means = category_means(typed.filter(has_category))
    out = attach(ranked, means, CATEGORY)
    rest = [c for c in RESULT_COLUMNS if c not in CATEGORY]
    return out.select(
        *id_columns, *CATEGORY, *rest,
        "athlete_age_at_event", "event_distance_km", "rank_in_event", "avg_speed_category",
    )


# Reference SQL (DuckDB) for the typed results.
TYPED_RESULTS_SQL = f"""
SELECT result_id, event_year, event_dates, event_name, event_distance, event_num_finishers,
       athlete_performance, athlete_club, athlete_country, {sql_parts.BIRTH_YEAR} AS athlete_birth_year,
       athlete_gender, athlete_age_category, {sql_parts.SPEED} AS athlete_avg_speed, athlete_id,
       event_year - {sql_parts.BIRTH_YEAR} AS athlete_age_at_event,
       {sql_parts.DISTANCE_KM} AS event_distance_km
FROM race_results
"""

# Reference SQL (DuckDB) for the ranked results with category means.
RANKED_RESULTS_SQL = f"""
WITH t AS ({TYPED_RESULTS_SQL}),
r AS (SELECT *, {sql_parts.EDITION_RANK} AS rank_in_event FROM t),
m AS (SELECT athlete_age_category, athlete_gender, avg(athlete_avg_speed) AS avg_speed_category
      FROM t WHERE athlete_age_category IS NOT NULL AND athlete_gender IS NOT NULL GROUP BY ALL)
SELECT r.result_id, r.athlete_age_category, r.athlete_gender, r.event_year, r.event_dates,
       r.event_name, r.event_distance, r.event_num_finishers, r.athlete_performance, r.athlete_club,
       r.athlete_country, r.athlete_birth_year, r.athlete_avg_speed, r.athlete_id,
       r.athlete_age_at_event, r.event_distance_km, r.rank_in_event, m.avg_speed_category
FROM r JOIN m ON r.athlete_age_category = m.athlete_age_category AND r.athlete_gender = m.athlete_gender
"""
