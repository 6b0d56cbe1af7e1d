"""The full athlete profile: ranked results enriched with everything known about the athlete.

The profile chains the analyses in a fixed order, and the order matters: each
enrichment that matches rows to a per-key table keeps only rows whose key is
present, so later steps see fewer rows.

1. All rows: typed, ranked within the edition (ranks use all rows).
2. Rows with an age category and gender: category mean and difference, podium
   summary (left: NULL without podium), history (running event count, previous
   speed and change), country statistics over these rows.
3. Rows that also have a country: performance band, running mean speed,
   distinct distance labels over these rows.
4. Rows that also have an athlete id: percentile within the category over
   these rows, and the athlete's mean speed per year, one column per year.

Every per-key table is an aggregate of the very rows it is matched to, so the
"keep matching rows" steps are NOT NULL filters; the attached values come from
size-checked lookups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.functions import iso_date_year, performance_band
from pacekit.operators.history import history
from pacekit.operators.lookup import attach, stage
from pacekit.operators.ranking import percent_rank_lookup
from pacekit.plans.history import DEFAULT_YEARS, periods_of, year_column
from pacekit.plans import sql_parts
from pacekit.plans.results import TYPED_RESULTS_SQL, category_means, edition_ranks, typed_results
from pacekit.schema import ATHLETE, CATEGORY, SPEED

REPORT_COLUMNS = [
    "athlete_id",
    "event_name",
    "athlete_avg_speed",
    "rank_in_event",
    "speed_diff_from_avg",
    "cumulative_events",
    "performance_category",
    "speed_percentile",
]


def _not_null(*cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def athlete_profile(
    raw: DataFrame,
    years: Sequence[int] | None = None,
    year_from_dates: bool = False,
    report_only: bool = False,
) -> DataFrame:
    """The full profile (or only its eight report columns with ``report_only``).

    The yearly means have one column for each of ``years``, by default for every
    year found in the data.
    ``year_from_dates`` takes the event year from ISO date text first (other
    date texts then give a NULL year); by default the stored year is kept.

    The text is parsed and the editions are ranked once, into a written table.
    Every lookup is one narrow scan of it and one aggregation. The rows are
    ordered once for the history, which also gathers what is known of each
    athlete, and enriched by size-checked joins.
    """
    typed = typed_results(raw)
    if year_from_dates:
        typed = typed.withColumn("event_year", iso_date_year("event_dates")).withColumn(
            "athlete_age_at_event", (F.col("event_year") - F.col("athlete_birth_year")).cast("int")
        )
    typed = stage(edition_ranks(typed), "ranked_results")
    rows2 = typed.filter(_not_null(*CATEGORY))
    rows3 = rows2.filter(F.col("athlete_country").isNotNull())
    rows4 = rows3.filter(F.col(ATHLETE).isNotNull())

    means = category_means(rows2)
    pct = percent_rank_lookup(rows4, CATEGORY, SPEED, "speed_percentile")

    # History over step 2 rows; the running mean only averages step 3 rows
    # (the others are masked), so one per-(athlete, year) lookup serves both.
    has_country = F.col("athlete_country").isNotNull()
    totals = {}
    if not report_only:
        # What is known of an athlete: podiums over step 2 rows, distance labels and yearly means
        # over step 4 rows, which for an athlete with an id are their rows with a country.
        years = periods_of(typed, "event_year") if years is None else years
        podium = F.col("rank_in_event") <= 3
        totals = {
            "__podiums": F.collect_list(F.when(podium, F.struct("event_name"))),
            "__distances": F.collect_set(F.when(has_country, F.col("event_distance"))),
        }
    out = history(rows2.filter(F.col(ATHLETE).isNotNull()), ATHLETE, "event_year", "result_id", value=SPEED,
                  counted="event_name", running_count="cumulative_events", previous="prev_speed",
                  change="speed_improvement", running_mean=None if report_only else "speed_ema",
                  mean_value=F.when(has_country, F.col(SPEED)),
                  period_means=None if report_only else "__means", totals=totals)
    out = out.filter(has_country)
    out = attach(out, means, CATEGORY).withColumn(
        "speed_diff_from_avg", F.col(SPEED).cast("double") - F.col("avg_speed_category")
    )
    out = out.withColumn("performance_category", performance_band("speed_diff_from_avg"))
    out = attach(out, pct, CATEGORY + [SPEED], null_safe=True)
    if report_only:
        return out.select(*REPORT_COLUMNS)

    countries = rows2.groupBy("athlete_country").agg(
        F.count_distinct(ATHLETE).alias("num_athletes"),
        F.avg(SPEED).alias("country_avg_speed"),
        F.stddev_samp(SPEED).alias("country_speed_stddev"),
    )
    out = attach(out, countries, ["athlete_country"])
    # Higher-order functions keep this wide selection out of whole-stage code, where it would
    # be one method, too long to be compiled.
    finished = F.size("__podiums") > 0
    events = F.filter(F.transform("__podiums", lambda p: p["event_name"]), lambda name: name.isNotNull())
    found = {
        "top_3_finishes": F.when(finished, F.size("__podiums").cast("long")),
        "top_events": F.when(finished, F.sort_array(events)),
        "num_different_distances": F.size("__distances").cast("long"),
    }
    leading = [ATHLETE, "athlete_country", *CATEGORY]
    inputs = [c for c in raw.columns if c not in leading]
    derived = [
        "athlete_age_at_event", "event_distance_km", "rank_in_event", "avg_speed_category",
        "speed_diff_from_avg", "top_3_finishes", "top_events", "cumulative_events", "prev_speed",
        "speed_improvement", "num_athletes", "country_avg_speed", "country_speed_stddev",
        "performance_category", "speed_ema", "num_different_distances", "speed_percentile",
    ]
    year_cols = [F.col("__means")[F.lit(y).cast("int")].alias(year_column(y)) for y in years]
    return out.select(*leading, *inputs, *[found[c].alias(c) if c in found else c for c in derived], *year_cols)


def athlete_profile_report(raw: DataFrame) -> DataFrame:
    """The profile's eight report columns for every profiled result."""
    return athlete_profile(raw, report_only=True)


_W_ROWS = "PARTITION BY athlete_id ORDER BY event_year ASC NULLS FIRST, result_id ASC"
_INPUTS = (
    "result_id, event_year, event_dates, event_name, event_distance, event_num_finishers, "
    "athlete_performance, athlete_club, athlete_birth_year, athlete_avg_speed"
)
_YEAR_COLS = ", ".join(f"y.y{y}" for y in DEFAULT_YEARS)
_YEAR_MEANS = ", ".join(f"avg(athlete_avg_speed) FILTER (WHERE event_year = {y}) AS y{y}" for y in DEFAULT_YEARS)

# Reference SQL (DuckDB): the staged athlete profile.
ATHLETE_PROFILE_SQL = f"""
WITH t AS ({TYPED_RESULTS_SQL}),
r AS (SELECT *, {sql_parts.EDITION_RANK} AS rank_in_event FROM t),
r2 AS (SELECT * FROM r WHERE athlete_age_category IS NOT NULL AND athlete_gender IS NOT NULL),
m AS (SELECT athlete_age_category, athlete_gender, avg(athlete_avg_speed) AS avg_speed_category
      FROM r2 GROUP BY ALL),
s2 AS (SELECT r2.*, m.avg_speed_category,
              CAST(r2.athlete_avg_speed AS DOUBLE) - m.avg_speed_category AS speed_diff_from_avg,
              count(r2.event_name) OVER (PARTITION BY r2.athlete_id
                  ORDER BY r2.event_year ASC NULLS FIRST, r2.result_id ASC
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_events,
              lag(r2.athlete_avg_speed) OVER (PARTITION BY r2.athlete_id
                  ORDER BY r2.event_year ASC NULLS FIRST, r2.result_id ASC) AS prev_speed
       FROM r2 JOIN m USING (athlete_age_category, athlete_gender)),
p AS (SELECT athlete_id, count(*) AS top_3_finishes,
             coalesce(list_sort(list(event_name) FILTER (WHERE event_name IS NOT NULL)), []) AS top_events
      FROM s2 WHERE rank_in_event <= 3 AND athlete_id IS NOT NULL GROUP BY athlete_id),
c AS (SELECT athlete_country, count(DISTINCT athlete_id) AS num_athletes,
             avg(athlete_avg_speed) AS country_avg_speed, stddev_samp(athlete_avg_speed) AS country_speed_stddev
      FROM s2 GROUP BY athlete_country),
s3 AS (SELECT *, avg(athlete_avg_speed) OVER (PARTITION BY athlete_id ORDER BY event_year ASC NULLS FIRST
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS speed_ema
       FROM s2 WHERE athlete_country IS NOT NULL),
d AS (SELECT athlete_id, count(DISTINCT event_distance) AS num_different_distances FROM s3 GROUP BY athlete_id),
s4 AS (SELECT *, percent_rank() OVER (PARTITION BY athlete_age_category, athlete_gender
                 ORDER BY athlete_avg_speed ASC NULLS FIRST) AS speed_percentile
       FROM s3 WHERE athlete_id IS NOT NULL),
y AS (SELECT athlete_id, {_YEAR_MEANS} FROM s4 GROUP BY athlete_id)
SELECT s4.athlete_id, s4.athlete_country, s4.athlete_age_category, s4.athlete_gender,
       {", ".join("s4." + c.strip() for c in _INPUTS.split(","))},
       s4.athlete_age_at_event, s4.event_distance_km, s4.rank_in_event, s4.avg_speed_category,
       s4.speed_diff_from_avg, p.top_3_finishes, p.top_events, s4.cumulative_events, s4.prev_speed,
       s4.athlete_avg_speed - s4.prev_speed AS speed_improvement,
       c.num_athletes, c.country_avg_speed, c.country_speed_stddev,
       {sql_parts.band("s4.speed_diff_from_avg")} AS performance_category,
       s4.speed_ema, d.num_different_distances, s4.speed_percentile, {_YEAR_COLS}
FROM s4 LEFT JOIN p ON s4.athlete_id = p.athlete_id
JOIN c ON s4.athlete_country = c.athlete_country
JOIN d ON s4.athlete_id = d.athlete_id
JOIN y ON s4.athlete_id = y.athlete_id
"""

# Reference SQL (DuckDB): the profile's eight report columns.
ATHLETE_PROFILE_REPORT_SQL = f"SELECT {', '.join(REPORT_COLUMNS)} FROM ({ATHLETE_PROFILE_SQL})"
