"""Data quality of the results table: repeats, deduplication, column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.functions import is_decimal_text, iso_date_year, speed_from_text
from pacekit.schema import RESULT_COLUMNS, SPEED
from pacekit.plans import sql_parts


def evenly_dealt(raw: DataFrame) -> DataFrame:
    """The same rows in parts of equal size, to merge whole rows that are equal.

    Hardly any row has a copy, so a task holds nearly all rows it reads while it merges them. Large
    files would give it millions. Dealt out by id, copies of one row still don't meet in one task.
    """
    return raw.repartition("result_id")


def repeated_results(raw: DataFrame) -> DataFrame:
    """Groups of rows equal in all 13 result columns (NULL equal to NULL) with copies."""
    return (
        evenly_dealt(raw).groupBy(*RESULT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("result_id").alias("first_result_id"))
        .filter(F.col("copies") > 1)
    )


def distinct_results(raw: DataFrame) -> DataFrame:
    """One row per group of equal results: the smallest result_id and the 13 columns."""
    return evenly_dealt(raw).groupBy(*RESULT_COLUMNS).agg(F.min("result_id").alias("result_id")).select(
        "result_id", *RESULT_COLUMNS
    )


def _bad(column: str):
    c = F.col(column)
    if column == SPEED:
        return ~is_decimal_text(c)
    if column == "event_dates":
        return iso_date_year(c).isNull()
    if column == "event_distance":
        return ~c.rlike("[0-9]")
    return F.lit(False)


def results_quality_profile(raw: DataFrame) -> DataFrame:
    """Per result column: NULL values and non-NULL values that do not fit its form.

    One pass over the table computes all 26 counts; the single result row is
    then turned into one row per column.
    """
    aggs = []
    for c in RESULT_COLUMNS:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"))
        aggs.append(F.count(F.when(F.col(c).isNotNull() & _bad(c), 1)).alias(f"{c}__bad"))
    counts = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("null_count"),
                     F.col(f"{c}__bad").alias("bad_count"))
            for c in RESULT_COLUMNS
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def describe_results(raw: DataFrame) -> DataFrame:
    """count, mean, stddev, min and max of speed, birth year and finisher count, as doubles."""
    measured = {
        SPEED: speed_from_text(SPEED).cast("double"),
        "athlete_birth_year": F.col("athlete_birth_year").cast("double"),
        "event_num_finishers": F.col("event_num_finishers").cast("double"),
    }
    typed = raw.select(*[v.alias(k) for k, v in measured.items()])
    stats = {
        "count": lambda c: F.count(c).cast("double"),
        "mean": F.avg,
        "stddev": F.stddev_samp,
        "min": F.min,
        "max": F.max,
    }
    one = typed.agg(*[f(c).alias(f"{c}__{s}") for s, f in stats.items() for c in measured])
    rows = F.array(
        *[
            F.struct(F.lit(s).alias("summary"), *[F.col(f"{c}__{s}").alias(c) for c in measured])
            for s in stats
        ]
    )
    return one.select(F.explode(rows).alias("r")).select("r.*")


_COLS = ", ".join(RESULT_COLUMNS)

# Reference SQL (DuckDB): groups of repeated results.
REPEATED_RESULTS_SQL = f"""
SELECT {_COLS}, count(*) AS copies, min(result_id) AS first_result_id
FROM race_results GROUP BY ALL HAVING count(*) > 1
"""

# Reference SQL (DuckDB): one row per group of equal results.
DISTINCT_RESULTS_SQL = f"""
SELECT min(result_id) AS result_id, {_COLS} FROM race_results GROUP BY ALL
"""

_BAD = {
    "athlete_avg_speed": r"NOT regexp_full_match(athlete_avg_speed, '\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*')",
    "event_dates": (
        "NOT (regexp_full_match(event_dates, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "AND TRY_CAST(event_dates AS DATE) IS NOT NULL)"
    ),
    "event_distance": "NOT regexp_matches(event_distance, '[0-9]')",
}

# Reference SQL (DuckDB): missing and malformed values per result column.
RESULTS_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_BAD.get(c, 'false')}) AS bad_count FROM race_results"
    for c in RESULT_COLUMNS
)

_DESCRIBED = (
    "SELECT CAST(" + sql_parts.SPEED + " AS DOUBLE) AS s, CAST(athlete_birth_year AS DOUBLE) AS b, "
    "CAST(event_num_finishers AS DOUBLE) AS f FROM race_results"
)

# Reference SQL (DuckDB): count, mean, stddev, min and max of the measured columns.
DESCRIBE_RESULTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS summary, {f.format('s')} AS athlete_avg_speed, {f.format('b')} AS athlete_birth_year, "
    f"{f.format('f')} AS event_num_finishers FROM ({_DESCRIBED})"
    for name, f in [
        ("count", "CAST(count({}) AS DOUBLE)"),
        ("mean", "avg({})"),
        ("stddev", "stddev_samp({})"),
        ("min", "min({})"),
        ("max", "max({})"),
    ]
)
