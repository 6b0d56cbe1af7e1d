"""Grouped summaries of race results: countries, clubs, editions, years, ages.

All are single aggregations. Spark aggregates partially on the map side before
the shuffle, and distinct counts are planned as a two-level aggregation keyed by
(group, value), which spreads a hot group across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekit.functions import age_at_event, distance_km
from pacekit.operators.lookup import attach
from pacekit.plans.results import with_speed
from pacekit.schema import ATHLETE, EDITION, SPEED
from pacekit.plans import sql_parts



def _distinct(c: str):
    return F.count_distinct(c)


def country_stats(typed: DataFrame) -> DataFrame:
    """Per country: distinct athletes, mean speed, sample standard deviation of speed."""
    return typed.groupBy("athlete_country").agg(
        _distinct(ATHLETE).alias("num_athletes"),
        F.avg(SPEED).alias("country_avg_speed"),
        F.stddev_samp(SPEED).alias("country_speed_stddev"),
    )


def country_speed_stats(raw: DataFrame) -> DataFrame:
    return country_stats(with_speed(raw.select("athlete_country", ATHLETE, SPEED)))


def results_with_country_stats(raw: DataFrame) -> DataFrame:
    """Rows with a country, carrying that country's statistics."""
    typed = with_speed(raw.select("result_id", "athlete_country", ATHLETE, SPEED))
    rows = typed.filter(F.col("athlete_country").isNotNull()).select("result_id", "athlete_country")
    return attach(rows, country_stats(typed), ["athlete_country"])


def distances_per_athlete(raw: DataFrame) -> DataFrame:
    """Per athlete (NULL ids one group): distinct non-NULL distance labels."""
    return raw.groupBy(ATHLETE).agg(_distinct("event_distance").alias("num_different_distances"))


def results_with_distance_count(raw: DataFrame) -> DataFrame:
    rows = raw.filter(F.col(ATHLETE).isNotNull()).select("result_id", ATHLETE)
    counts = distances_per_athlete(raw.filter(F.col(ATHLETE).isNotNull()))
    return attach(rows, counts, [ATHLETE])


def country_segment_summary(raw: DataFrame, country: str = "GER") -> DataFrame:
    """For one country: mean speed and results with an athlete id per year, event, gender."""
    rows = with_speed(
        raw.filter(F.col("athlete_country") == country).select(
            "event_year", "athlete_country", "event_name", "athlete_gender", ATHLETE, SPEED
        )
    )
    return rows.groupBy("event_year", "athlete_country", "event_name", "athlete_gender").agg(
        F.avg(SPEED).alias("avg_speed"), F.count(ATHLETE).alias("num_athletes")
    )


def event_edition_summary(raw: DataFrame) -> DataFrame:
    typed = with_speed(raw.select(*EDITION, ATHLETE, SPEED))
    return typed.groupBy(*EDITION).agg(
        F.count(F.lit(1)).alias("results"),
        _distinct(ATHLETE).alias("athletes"),
        F.count(SPEED).alias("timed"),
        F.max(SPEED).alias("best_speed"),
        F.avg(SPEED).alias("mean_speed"),
    )


def personal_bests(raw: DataFrame) -> DataFrame:
    """Per (athlete, distance label): races, best speed and the first year it was run."""
    typed = with_speed(raw.select(ATHLETE, "event_distance", "event_year", SPEED)).filter(
        F.col(ATHLETE).isNotNull() & F.col("event_distance").isNotNull()
    )
    # The smallest (-speed, year missing, year) over timed rows is the best speed
    # and, among rows holding it, the smallest known year.
    best = F.min(
        F.when(
            F.col(SPEED).isNotNull(),
            F.struct(
                (-F.col(SPEED)).alias("neg"),
                F.col("event_year").isNull().alias("no_year"),
                F.col("event_year").alias("year"),
            ),
        )
    )
    return (
        typed.groupBy(ATHLETE, "event_distance")
        .agg(F.count(F.lit(1)).alias("races"), best.alias("__best"))
        .select(
            ATHLETE,
            "event_distance",
            "races",
            (-F.col("__best.neg")).cast("float").alias("best_speed"),
            F.col("__best.year").cast("int").alias("best_year"),
        )
    )


def speed_by_age(raw: DataFrame) -> DataFrame:
    typed = with_speed(raw.select("athlete_gender", "event_year", "athlete_birth_year", SPEED))
    aged = typed.withColumn("age", age_at_event("event_year", "athlete_birth_year")).filter(
        F.col("age").isNotNull()
    )
    return aged.groupBy("athlete_gender", "age").agg(
        F.count(F.lit(1)).alias("results"), F.avg(SPEED).alias("mean_speed")
    )


def age_graded_speed(raw: DataFrame) -> DataFrame:
    """Each result's speed relative to the mean speed of its gender and age at the event.

    age_grade = speed / mean speed of all results with the same gender (NULL a
    group) and age; 1.0 is the average for that age, 1.2 is 20% faster. Rows
    without an age or a speed get NULL grades but stay in the output.
    """
    typed = with_speed(raw.select("result_id", "athlete_gender", "event_year", "athlete_birth_year", SPEED))
    aged = typed.withColumn("age", age_at_event("event_year", "athlete_birth_year")).drop(
        "event_year", "athlete_birth_year"
    )
    curve = speed_by_age(raw).select("athlete_gender", "age", F.col("mean_speed").alias("age_mean_speed"))
    out = attach(aged, curve, ["athlete_gender", "age"], how="left", null_safe=True)
    return out.select(
        "result_id", "athlete_gender", "age", SPEED, "age_mean_speed",
        (F.col(SPEED).cast("double") / F.col("age_mean_speed")).alias("age_grade"),
    )


def country_year_trend(raw: DataFrame) -> DataFrame:
    typed = with_speed(raw.select("athlete_country", "event_year", ATHLETE, SPEED))
    return typed.groupBy("athlete_country", "event_year").agg(
        F.count(F.lit(1)).alias("results"), _distinct(ATHLETE).alias("athletes"), F.avg(SPEED).alias("mean_speed")
    )


def club_summary(raw: DataFrame) -> DataFrame:
    typed = with_speed(raw.select("athlete_club", ATHLETE, SPEED)).filter(F.col("athlete_club").isNotNull())
    return typed.groupBy("athlete_club").agg(
        _distinct(ATHLETE).alias("athletes"), F.count(F.lit(1)).alias("results"), F.avg(SPEED).alias("mean_speed")
    )


def category_participation_by_year(raw: DataFrame) -> DataFrame:
    return raw.groupBy("event_year", "athlete_age_category", "athlete_gender").agg(
        F.count(F.lit(1)).alias("results"), _distinct(ATHLETE).alias("athletes")
    )


def athlete_career_span(raw: DataFrame) -> DataFrame:
    return (
        raw.filter(F.col(ATHLETE).isNotNull())
        .groupBy(ATHLETE)
        .agg(
            F.min("event_year").alias("first_year"),
            F.max("event_year").alias("last_year"),
            F.count(F.lit(1)).alias("results"),
            _distinct("event_name").alias("events"),
        )
    )


def finisher_count_check(raw: DataFrame) -> DataFrame:
    return raw.groupBy(*EDITION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("event_num_finishers").alias("reported_min"),
        F.max("event_num_finishers").alias("reported_max"),
        _distinct("event_num_finishers").alias("reported_values"),
    )


def distance_label_summary(raw: DataFrame) -> DataFrame:
    typed = with_speed(raw.select("event_distance", SPEED))
    return typed.groupBy("event_distance").agg(
        F.count(F.lit(1)).alias("results"), F.avg(SPEED).alias("mean_speed")
    ).select("event_distance", distance_km("event_distance").alias("distance_km"), "results", "mean_speed")


def athlete_country_changes(raw: DataFrame) -> DataFrame:
    """Athletes whose results name two or more distinct country texts."""
    pairs = (
        raw.filter(F.col(ATHLETE).isNotNull() & F.col("athlete_country").isNotNull())
        .select(ATHLETE, "athlete_country")
        .distinct()
    )
    return (
        pairs.groupBy(ATHLETE)
        .agg(F.count(F.lit(1)).alias("countries"), F.sort_array(F.collect_list("athlete_country")).alias("country_list"))
        .filter(F.col("countries") >= 2)
    )


def athlete_retention(raw: DataFrame) -> DataFrame:
    """Per starting year and years since: how many athletes of that start raced, and their share.

    An athlete counts once a year, so even a hot athlete has only as many rows as there are years.
    """
    active = raw.select(ATHLETE, "event_year").dropna().distinct()
    first = F.min("event_year").over(Window.partitionBy(ATHLETE))
    years = active.select(first.alias("first_year"), (F.col("event_year") - first).alias("years_since"))
    counts = years.groupBy("first_year", "years_since").agg(F.count(F.lit(1)).alias("active_athletes"))
    started = F.max(F.when(F.col("years_since") == 0, F.col("active_athletes"))).over(Window.partitionBy("first_year"))
    return counts.withColumn("cohort_size", started).select(
        "first_year", "years_since", "cohort_size", "active_athletes",
        (F.col("active_athletes") / F.col("cohort_size")).alias("retention"))


_T = f"({sql_parts.SPEED_RESULTS})"

# Reference SQL (DuckDB): athletes, mean and sample deviation of speed per country.
COUNTRY_SPEED_STATS_SQL = f"""
SELECT athlete_country, count(DISTINCT athlete_id) AS num_athletes,
       avg(athlete_avg_speed) AS country_avg_speed, stddev_samp(athlete_avg_speed) AS country_speed_stddev
FROM {_T} GROUP BY athlete_country
"""

# Reference SQL (DuckDB): country statistics attached to each result with a country.
RESULTS_WITH_COUNTRY_STATS_SQL = f"""
SELECT r.result_id, r.athlete_country, s.num_athletes, s.country_avg_speed, s.country_speed_stddev
FROM race_results r JOIN ({COUNTRY_SPEED_STATS_SQL}) s ON r.athlete_country = s.athlete_country
"""

# Reference SQL (DuckDB): distinct distance labels per athlete.
DISTANCES_PER_ATHLETE_SQL = """
SELECT athlete_id, count(DISTINCT event_distance) AS num_different_distances
FROM race_results GROUP BY athlete_id
"""

# Reference SQL (DuckDB): distance-label count attached to each result with an athlete.
RESULTS_WITH_DISTANCE_COUNT_SQL = f"""
SELECT r.result_id, r.athlete_id, d.num_different_distances
FROM race_results r JOIN ({DISTANCES_PER_ATHLETE_SQL}) d ON r.athlete_id = d.athlete_id
"""

# Reference SQL (DuckDB): one country's mean speed and athlete rows per year, event, gender.
COUNTRY_SEGMENT_SUMMARY_SQL = f"""
SELECT event_year, athlete_country, event_name, athlete_gender,
       avg(athlete_avg_speed) AS avg_speed, count(athlete_id) AS num_athletes
FROM {_T} WHERE athlete_country = 'GER' GROUP BY ALL
"""

# Reference SQL (DuckDB): per edition counts and speeds.
EVENT_EDITION_SUMMARY_SQL = f"""
SELECT event_name, event_year, count(*) AS results, count(DISTINCT athlete_id) AS athletes,
       count(athlete_avg_speed) AS timed, max(athlete_avg_speed) AS best_speed,
       avg(athlete_avg_speed) AS mean_speed
FROM {_T} GROUP BY event_name, event_year
"""

# Reference SQL (DuckDB): best speed, races and first best year per athlete and distance.
PERSONAL_BESTS_SQL = f"""
WITH t AS (SELECT * FROM {_T} WHERE athlete_id IS NOT NULL AND event_distance IS NOT NULL),
b AS (SELECT athlete_id, event_distance, count(*) AS races, max(athlete_avg_speed) AS best_speed
      FROM t GROUP BY ALL)
SELECT b.athlete_id, b.event_distance, b.races, b.best_speed,
       (SELECT min(t.event_year) FROM t WHERE t.athlete_id = b.athlete_id
          AND t.event_distance = b.event_distance AND t.athlete_avg_speed = b.best_speed) AS best_year
FROM b
"""

# Reference SQL (DuckDB): age curve by gender.
SPEED_BY_AGE_SQL = f"""
SELECT athlete_gender, event_year - {sql_parts.BIRTH_YEAR} AS age, count(*) AS results,
       avg(athlete_avg_speed) AS mean_speed
FROM {_T} WHERE event_year - {sql_parts.BIRTH_YEAR} IS NOT NULL GROUP BY ALL
"""

# Reference SQL (DuckDB): speed relative to the mean of the same gender and age.
AGE_GRADED_SPEED_SQL = f"""
WITH t AS (SELECT result_id, athlete_gender, event_year - {sql_parts.BIRTH_YEAR} AS age, athlete_avg_speed
           FROM {_T}),
c AS (SELECT athlete_gender, age, avg(athlete_avg_speed) AS age_mean_speed FROM t WHERE age IS NOT NULL GROUP BY ALL)
SELECT t.result_id, t.athlete_gender, t.age, t.athlete_avg_speed, c.age_mean_speed,
       CAST(t.athlete_avg_speed AS DOUBLE) / c.age_mean_speed AS age_grade
FROM t LEFT JOIN c ON t.athlete_gender IS NOT DISTINCT FROM c.athlete_gender AND t.age = c.age
"""

# Reference SQL (DuckDB): results, athletes and mean speed per country and year.
COUNTRY_YEAR_TREND_SQL = f"""
SELECT athlete_country, event_year, count(*) AS results, count(DISTINCT athlete_id) AS athletes,
       avg(athlete_avg_speed) AS mean_speed
FROM {_T} GROUP BY ALL
"""

# Reference SQL (DuckDB): athletes, results and mean speed per club.
CLUB_SUMMARY_SQL = f"""
SELECT athlete_club, count(DISTINCT athlete_id) AS athletes, count(*) AS results,
       avg(athlete_avg_speed) AS mean_speed
FROM {_T} WHERE athlete_club IS NOT NULL GROUP BY ALL
"""

# Reference SQL (DuckDB): results and athletes per year and category.
CATEGORY_PARTICIPATION_BY_YEAR_SQL = """
SELECT event_year, athlete_age_category, athlete_gender, count(*) AS results,
       count(DISTINCT athlete_id) AS athletes
FROM race_results GROUP BY ALL
"""

# Reference SQL (DuckDB): first and last year, results and events per athlete.
ATHLETE_CAREER_SPAN_SQL = """
SELECT athlete_id, min(event_year) AS first_year, max(event_year) AS last_year, count(*) AS results,
       count(DISTINCT event_name) AS events
FROM race_results WHERE athlete_id IS NOT NULL GROUP BY ALL
"""

# Reference SQL (DuckDB): reported finisher counts against rows per edition.
FINISHER_COUNT_CHECK_SQL = """
SELECT event_name, event_year, count(*) AS rows, min(event_num_finishers) AS reported_min,
       max(event_num_finishers) AS reported_max, count(DISTINCT event_num_finishers) AS reported_values
FROM race_results GROUP BY ALL
"""

# Reference SQL (DuckDB): results, parsed km and mean speed per distance label.
DISTANCE_LABEL_SUMMARY_SQL = f"""
SELECT event_distance, {sql_parts.DISTANCE_KM} AS distance_km, count(*) AS results,
       avg(athlete_avg_speed) AS mean_speed
FROM {_T} GROUP BY event_distance
"""

# Reference SQL (DuckDB): athletes with two or more distinct country texts.
ATHLETE_COUNTRY_CHANGES_SQL = """
SELECT athlete_id, count(DISTINCT athlete_country) AS countries,
       list_sort(list(DISTINCT athlete_country)) AS country_list
FROM race_results WHERE athlete_id IS NOT NULL AND athlete_country IS NOT NULL
GROUP BY athlete_id HAVING count(DISTINCT athlete_country) >= 2
"""

# Reference SQL (DuckDB): athletes of each starting year who race again later.
ATHLETE_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT athlete_id, event_year FROM race_results
           WHERE athlete_id IS NOT NULL AND event_year IS NOT NULL),
f AS (SELECT athlete_id, min(event_year) AS first_year FROM a GROUP BY ALL),
c AS (SELECT first_year, count(*) AS cohort_size FROM f GROUP BY ALL)
SELECT first_year, event_year - first_year AS years_since, cohort_size, count(*) AS active_athletes,
       count(*) / cohort_size AS retention
FROM a JOIN f USING (athlete_id) JOIN c USING (first_year) GROUP BY first_year, event_year, cohort_size
"""
