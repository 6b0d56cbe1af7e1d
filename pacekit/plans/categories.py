"""Category statistics: mean speeds, differences from them, bands and percentiles.

A category is (athlete_age_category, athlete_gender). Categories are few and
large, so every per-category value is computed by aggregation (with map-side
partial aggregation) and attached back with a size-checked broadcast; no job
sorts a whole category in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.functions import performance_band
from pacekit.operators.lookup import attach
from pacekit.operators.ranking import percent_rank_within
from pacekit.plans.results import category_means, with_speed
from pacekit.schema import CATEGORY, SPEED
from pacekit.plans import sql_parts

def _has_category():
    return F.col(CATEGORY[0]).isNotNull() & F.col(CATEGORY[1]).isNotNull()


def category_mean_speed(raw: DataFrame) -> DataFrame:
    """Mean speed per category over all years and distances; NULL keys are groups."""
    return category_means(with_speed(raw.select(*CATEGORY, SPEED)))


def speed_diff_from_category(raw: DataFrame) -> DataFrame:
    """Rows with a category, their category mean and the difference from it."""
    typed = with_speed(raw.select("result_id", *CATEGORY, SPEED)).filter(_has_category())
    out = attach(typed, category_means(typed), CATEGORY)
    return out.withColumn("speed_diff_from_avg", F.col(SPEED).cast("double") - F.col("avg_speed_category"))


def performance_bands(raw: DataFrame) -> DataFrame:
    """Rows with a category labelled by their distance from the category mean."""
    return speed_diff_from_category(raw).withColumn(
        "performance_category", performance_band("speed_diff_from_avg")
    )


def speed_percentile(raw: DataFrame) -> DataFrame:
    """Percent rank of each speed within its category, slowest first, NULL lowest."""
    typed = with_speed(raw.select("result_id", *CATEGORY, SPEED))
    return percent_rank_within(typed, CATEGORY, SPEED, "speed_percentile").select(
        "result_id", *CATEGORY, SPEED, "speed_percentile"
    )


# Reference SQL (DuckDB): mean speed per category.
CATEGORY_MEAN_SPEED_SQL = f"""
SELECT athlete_age_category, athlete_gender, avg(athlete_avg_speed) AS avg_speed_category
FROM ({sql_parts.SPEED_RESULTS}) GROUP BY ALL
"""

# Reference SQL (DuckDB): category mean and the difference from it.
SPEED_DIFF_FROM_CATEGORY_SQL = f"""
WITH t AS (SELECT * FROM ({sql_parts.SPEED_RESULTS})
           WHERE athlete_age_category IS NOT NULL AND athlete_gender IS NOT NULL),
m AS (SELECT athlete_age_category, athlete_gender, avg(athlete_avg_speed) AS avg_speed_category
      FROM t GROUP BY ALL)
SELECT t.result_id, t.athlete_age_category, t.athlete_gender, t.athlete_avg_speed, m.avg_speed_category,
       CAST(t.athlete_avg_speed AS DOUBLE) - m.avg_speed_category AS speed_diff_from_avg
FROM t JOIN m USING (athlete_age_category, athlete_gender)
"""

# Reference SQL (DuckDB): performance band of every result with a category.
PERFORMANCE_BANDS_SQL = f"""
SELECT *, {sql_parts.band("speed_diff_from_avg")} AS performance_category
FROM ({SPEED_DIFF_FROM_CATEGORY_SQL})
"""

# Reference SQL (DuckDB): percent rank of speed within the category.
SPEED_PERCENTILE_SQL = f"""
SELECT result_id, athlete_age_category, athlete_gender, athlete_avg_speed,
       percent_rank() OVER (PARTITION BY athlete_age_category, athlete_gender
                            ORDER BY athlete_avg_speed ASC NULLS FIRST) AS speed_percentile
FROM ({sql_parts.SPEED_RESULTS})
"""
