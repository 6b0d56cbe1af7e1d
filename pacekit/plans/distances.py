"""How speed at one race distance converts to another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.operators.lookup import stage
from pacekit.operators.ranking import group_medians
from pacekit.plans import sql_parts
from pacekit.plans.results import with_speed
from pacekit.schema import ATHLETE, SPEED


def distance_speed_factors(raw: DataFrame) -> DataFrame:
    """For each ordered pair of distances, the median ratio of an athlete's best speeds at both in one year.

    ``seasons`` counts the athletes' years with both distances. Both directions are listed, as the
    median of the reversed ratios is not always the reverse of the median.
    """
    season = [ATHLETE, "event_year"]
    used = with_speed(raw.select(*season, "event_distance", SPEED)).dropna().where(F.col(SPEED) > 0)
    bests = stage(used.groupBy(*season, "event_distance").agg(F.max(SPEED).cast("double").alias("speed")), "season_bests")
    start = bests.withColumnsRenamed({"event_distance": "from_distance", "speed": "from_speed"})
    end = bests.withColumnsRenamed({"event_distance": "to_distance", "speed": "to_speed"})
    both = start.join(end, season).where("from_distance <> to_distance").select(
        "from_distance", "to_distance", (F.col("to_speed") / F.col("from_speed")).alias("ratio"))
    return group_medians(both, ["from_distance", "to_distance"], "ratio", "speed_factor").select(
        "from_distance", "to_distance", F.col("n").alias("seasons"), "speed_factor")


# Reference SQL (DuckDB): median ratio of season speeds for each pair of distances.
DISTANCE_SPEED_FACTORS_SQL = f"""
WITH b AS (SELECT athlete_id, event_year, event_distance, CAST(max(athlete_avg_speed) AS DOUBLE) AS speed
           FROM ({sql_parts.SPEED_RESULTS})
           WHERE athlete_id IS NOT NULL AND event_year IS NOT NULL AND event_distance IS NOT NULL AND athlete_avg_speed > 0
           GROUP BY ALL)
SELECT x.event_distance AS from_distance, y.event_distance AS to_distance, count(*) AS seasons,
       median(y.speed / x.speed) AS speed_factor
FROM b x JOIN b y USING (athlete_id, event_year) WHERE x.event_distance <> y.event_distance GROUP BY ALL
"""
