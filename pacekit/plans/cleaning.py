"""One clean master table of results, and speeds recomputed from distance and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekit.functions import int_from_double, speed_from_text
from pacekit.plans import sql_parts
from pacekit.plans.quality import evenly_dealt
from pacekit.schema import RESULT_COLUMNS, SPEED

KM_PER_MILE = 1.609344
HOURS_PER_DAY = 24
WHITE_SPACE = " \t\r\n"
CODES = ["athlete_country", "athlete_gender", "athlete_age_category"]
TEXTS = ["event_name", "event_distance", "athlete_performance", "athlete_club", "athlete_id", *CODES]

# 2019-06-15; 15.06.2019; 14.-15.06.2019
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"
DOTTED_DATES = r"^(\d{2})\.(?:-(\d{2})\.)?(\d{2})\.(\d{4})$"

# A distance (63.5km, 100mi) or a duration (24h, 6d) at the start of the label.
LABEL = r"(?i)^(\d+(?:\.\d+)?)(km|mi|h|d)(?:\P{L}|$)"
TIME = r"^(\d+):([0-5]\d):([0-5]\d) h$"
KILOMETRES = r"^(\d+(?:\.\d+)?) km$"


def _text(name: str) -> Column:
    """The text without outer white space; empty text is NULL."""
    return F.nullif(F.trim(F.col(name), F.lit(WHITE_SPACE)), F.lit(""))


def event_days(dates: Column) -> Column:
    """First and last day of an event date text, as a struct; both NULL unless they are real and in order."""
    def day(pattern: str, year: int, month: int, day_: int) -> Column:
        return F.concat_ws("-", *[F.regexp_extract(dates, pattern, g) for g in (year, month, day_)]).try_cast("date")

    one = F.coalesce(day(ISO_DATE, 1, 2, 3), day(DOTTED_DATES, 4, 3, 1))
    is_range = F.regexp_extract(dates, DOTTED_DATES, 2) != ""
    last = F.when(is_range, day(DOTTED_DATES, 4, 3, 2)).otherwise(one)
    return F.when(one <= last, F.struct(one.alias("start"), last.alias("end")))


def standardized_results(raw: DataFrame) -> DataFrame:
    """Uniform codes, real dates and numeric speeds; rows that are then equal become one.

    Of equal rows the smallest ``result_id`` stays. They are found by hash
    aggregation on all columns, so copies are merged before the shuffle.
    """
    speed = F.regexp_replace(F.trim(F.col(SPEED), F.lit(WHITE_SPACE)), ",", ".")
    clean = evenly_dealt(raw).withColumns({
        **{c: F.upper(_text(c)) if c in CODES else _text(c) for c in TEXTS},
        SPEED: speed_from_text(speed),
        "athlete_birth_year": int_from_double("athlete_birth_year"),
        "__days": event_days(F.trim(F.col("event_dates"), F.lit(WHITE_SPACE))),
    }).withColumns({"start_date": F.col("__days.start"), "end_date": F.col("__days.end")})
    clean = clean.withColumn("event_year", F.coalesce(F.year("start_date"), "event_year"))
    rest = [c for c in RESULT_COLUMNS if c not in ("event_year", "event_dates")]
    columns = ["event_year", "start_date", "end_date", *rest]
    return clean.groupBy(*columns).agg(F.min("result_id").alias("result_id")).select("result_id", *columns)


def recovered_speeds(raw: DataFrame) -> DataFrame:
    """Reported and recomputed speed of every result.

    Races over a distance report the time, races over a time the distance;
    either way both are known. Stage races count with their total distance and
    time. ``ratio`` far from 1 shows a wrong report.
    """
    number = F.regexp_extract("event_distance", LABEL, 1).try_cast("double")
    unit = F.lower(F.regexp_extract("event_distance", LABEL, 2))
    h, m, s = (F.regexp_extract("athlete_performance", TIME, g).try_cast("double") for g in (1, 2, 3))
    run = F.regexp_extract("athlete_performance", KILOMETRES, 1).try_cast("double")
    km = F.when(unit == "km", number).when(unit == "mi", number * KM_PER_MILE).otherwise(run)
    hours = F.when(unit == "h", number).when(unit == "d", number * HOURS_PER_DAY).when(
        unit.isin("km", "mi"), (h * 3600 + m * 60 + s) / 3600)
    speeds = raw.select(
        "result_id", speed_from_text(SPEED).alias("reported_speed"),
        F.when((km > 0) & (hours > 0), km / hours).alias("computed_speed"))
    reported = F.col("reported_speed").cast("double")
    return speeds.withColumns({
        "speed": F.coalesce(reported, "computed_speed"),
        "ratio": F.when(reported != 0, F.col("computed_speed") / reported),
    })


_TRIMMED = {c: rf"nullif(trim({c}, e' \t\r\n'), '')" for c in [*TEXTS, "event_dates", SPEED]}
_PLAIN = ", ".join(f"{'upper(' + _TRIMMED[c] + ')' if c in CODES else _TRIMMED[c]} AS {c}" for c in TEXTS)
_OUT = ", ".join(c for c in RESULT_COLUMNS if c not in ("event_year", "event_dates"))

# Reference SQL (DuckDB): the master table; strptime reads each date form, and try_strptime refuses the rest.
STANDARDIZED_RESULTS_SQL = rf"""
WITH t AS (
  SELECT result_id, event_year, event_num_finishers, {_PLAIN}, {_TRIMMED["event_dates"]} AS d,
         {sql_parts.BIRTH_YEAR} AS athlete_birth_year,
         {sql_parts.SPEED.replace("(athlete_avg_speed", "(replace(athlete_avg_speed, ',', '.')")} AS athlete_avg_speed
  FROM race_results),
days AS (
  SELECT *,
    CASE WHEN regexp_full_match(d, '\d{{4}}-\d\d-\d\d') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(d, '\d\d\.\d\d\.\d{{4}}') THEN CAST(try_strptime(d, '%d.%m.%Y') AS DATE)
         WHEN regexp_full_match(d, '\d\d\.-\d\d\.\d\d\.\d{{4}}')
         THEN CAST(try_strptime(d[1:3] || d[8:], '%d.%m.%Y') AS DATE) END AS a,
    CASE WHEN regexp_full_match(d, '\d\d\.-\d\d\.\d\d\.\d{{4}}')
         THEN CAST(try_strptime(d[5:], '%d.%m.%Y') AS DATE) ELSE a END AS b
  FROM t),
dated AS (SELECT * REPLACE (coalesce(year(CASE WHEN a <= b THEN a END), event_year) AS event_year),
                 CASE WHEN a <= b THEN a END AS start_date, CASE WHEN a <= b THEN b END AS end_date FROM days)
SELECT min(result_id) AS result_id, event_year, start_date, end_date, {_OUT} FROM dated GROUP BY ALL
"""

# Reference SQL (DuckDB): reported and recomputed speeds.
RECOVERED_SPEEDS_SQL = rf"""
WITH t AS (
  SELECT result_id, {sql_parts.SPEED} AS reported_speed, athlete_performance AS p,
         TRY_CAST(regexp_extract(lower(event_distance), '^(\d+(?:\.\d+)?)(km|mi|h|d)([^\p{{L}}]|$)', 1) AS DOUBLE) AS n,
         regexp_extract(lower(event_distance), '^(\d+(?:\.\d+)?)(km|mi|h|d)([^\p{{L}}]|$)', 2) AS unit
  FROM race_results),
q AS (
  SELECT *,
    CASE unit WHEN 'km' THEN n WHEN 'mi' THEN n * 1.609344
         ELSE TRY_CAST(regexp_extract(p, '^(\d+(?:\.\d+)?) km$', 1) AS DOUBLE) END AS km,
    CASE WHEN unit = 'h' THEN n WHEN unit = 'd' THEN n * 24
         WHEN unit <> '' AND regexp_matches(p, '^\d+:[0-5]\d:[0-5]\d h$')
         THEN CAST(split_part(p, ':', 1) AS DOUBLE) + CAST(split_part(p, ':', 2) AS DOUBLE) / 60
              + CAST(split_part(p, ':', 3)[1:2] AS DOUBLE) / 3600 END AS hours
  FROM t),
c AS (SELECT *, CASE WHEN km > 0 AND hours > 0 THEN km / hours END AS computed_speed FROM q)
SELECT result_id, reported_speed, computed_speed, coalesce(CAST(reported_speed AS DOUBLE), computed_speed) AS speed,
       CASE WHEN reported_speed <> 0 THEN computed_speed / CAST(reported_speed AS DOUBLE) END AS ratio
FROM c
"""
