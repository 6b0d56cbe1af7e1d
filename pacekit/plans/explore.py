"""Exploration helpers: previews, reproducible samples and approximate statistics.

The approximate statistics use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles), which aggregate
partially on every executor and merge small fixed-size states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.functions import iso_date_year
from pacekit.plans.results import with_speed
from pacekit.schema import ATHLETE, CATEGORY, EDITION, RESULT_COLUMNS, SPEED

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% error
# bound lies five standard errors out.
# A sketch of 2**14 registers errs by about 0.6% (one standard deviation).
SKETCH_BITS = 14
# Rank accuracy of the quantile summary: errors stay within n / 10000 positions.
QUANTILE_ACCURACY = 10000


def preview(df: DataFrame, n: int = 20, order=("result_id",)) -> DataFrame:
    """The first n rows in a stated order; a top-n sort, never a full sort."""
    return df.orderBy(*order).limit(n)


def preview_results(raw: DataFrame, n: int = 20) -> DataFrame:
    return preview(raw.select("result_id", *RESULT_COLUMNS), n)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key=("result_id",)) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision is a hash of the row's key and the seed, so the same seed and
    input give the same rows however the input is split into partitions.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.filter(u < fraction)


def sampled_results(raw: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return bernoulli_sample(raw.select("result_id", *RESULT_COLUMNS), fraction, seed)


def _distinct(column: str):
    """Estimated number of distinct non-NULL values, exact to the unit in small groups."""
    filled = F.concat(F.lit("="), column)  # sketches skip empty text
    return F.hll_sketch_estimate(F.hll_sketch_agg(filled, F.lit(SKETCH_BITS)))


def approx_distinct_athletes_by_country(raw: DataFrame) -> DataFrame:
    return raw.groupBy("athlete_country").agg(
        _distinct(ATHLETE).alias("num_athletes")
    )


def approx_distinct_athletes_per_event(raw: DataFrame) -> DataFrame:
    return raw.groupBy("event_name").agg(_distinct(ATHLETE).alias("athletes"))


def approx_speed_quantiles_by_category(raw: DataFrame) -> DataFrame:
    typed = with_speed(raw.select(*CATEGORY, SPEED))
    q = F.percentile_approx(SPEED, [0.5, 0.9], QUANTILE_ACCURACY)
    return typed.groupBy(*CATEGORY).agg(q.alias("__q")).select(
        *CATEGORY, F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")
    )


def approx_edition_median_speed(raw: DataFrame) -> DataFrame:
    typed = with_speed(raw.select(*EDITION, SPEED))
    return typed.groupBy(*EDITION).agg(
        F.percentile_approx(SPEED, 0.5, QUANTILE_ACCURACY).alias("median_speed")
    )


def results_in_country(raw: DataFrame, country: str = "GER") -> DataFrame:
    """Results whose country text equals ``country`` exactly."""
    return raw.filter(F.col("athlete_country") == country).select("result_id", *RESULT_COLUMNS)


def event_year_from_dates(raw: DataFrame) -> DataFrame:
    """Event year taken from ISO date text; any other text gives NULL."""
    return raw.select("result_id", "event_dates", iso_date_year("event_dates").alias("event_year"))


_COLS = ", ".join(["result_id", *RESULT_COLUMNS])

# Reference SQL (DuckDB): the 20 results with the smallest result_id.
PREVIEW_RESULTS_SQL = f"SELECT {_COLS} FROM race_results ORDER BY result_id LIMIT 20"

# Reference SQL (DuckDB): results of country GER, exact text.
RESULTS_IN_COUNTRY_SQL = f"SELECT {_COLS} FROM race_results WHERE athlete_country = 'GER'"

# Reference SQL (DuckDB): event year from ISO date text.
EVENT_YEAR_FROM_DATES_SQL = """
SELECT result_id, event_dates,
       CASE WHEN regexp_full_match(event_dates, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(year(TRY_CAST(event_dates AS DATE)) AS INTEGER) END AS event_year
FROM race_results
"""
