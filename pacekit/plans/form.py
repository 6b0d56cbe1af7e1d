"""An athlete's form: the exponential moving average of their speeds, recent years weighing most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.operators.lookup import attach
from pacekit.plans import sql_parts
from pacekit.plans.results import with_speed
from pacekit.schema import ATHLETE, SPEED


def decayed_means(rows: DataFrame, entity: str, year: str, value: str, decay: float) -> DataFrame:
    """Return ``entity``, ``year`` and ``mean`` for every pair of them with a year.

    A value from n years before weighs ``decay`` ** n. Values are first summed by year, so an
    entity holds one entry for each of its years, however many rows it has. Weights count
    from the newest year with a value, so they don't vanish over long gaps.
    """
    yearly = rows.where(F.col(year).isNotNull()).groupBy(entity, year).agg(
        F.sum(F.col(value).cast("double")).alias("total"), F.count(value).alias("n"))
    years = yearly.groupBy(entity).agg(F.collect_list(F.struct(F.col(year).cast("long").alias("y"), "total", "n")).alias("all"))

    def mean_at(at):
        seen = F.filter("all", lambda z: (z["y"] <= at) & (z["n"] > 0))
        newest = F.array_max(F.transform(seen, lambda z: z["y"]))

        def weighed(field: str):
            return F.aggregate(F.transform(seen, lambda z: z[field] * F.pow(F.lit(float(decay)), newest - z["y"])),
                               F.lit(0.0), lambda total, x: total + x)

        return F.when(F.size(seen) > 0, weighed("total") / weighed("n"))

    means = years.select(entity, F.explode(F.transform("all", lambda z: F.struct(z["y"].alias("y"), mean_at(z["y"]).alias("mean")))))
    return means.select(entity, F.col("col.y").cast(rows.schema[year].dataType).alias(year), "col.mean")


def exponential_mean_speed(raw: DataFrame, decay: float = 0.5) -> DataFrame:
    """For each result, the mean of its athlete's speeds up to that year, each year back counting ``decay`` as much.

    Results without an athlete id count as one athlete. A result without a year has no mean and is in none.
    """
    if not 0 < decay <= 1:
        raise ValueError("decay must be above 0 and at most 1")
    typed = with_speed(raw.select("result_id", ATHLETE, "event_year", SPEED))
    means = decayed_means(typed, ATHLETE, "event_year", SPEED, decay).withColumnRenamed("mean", "exponential_mean")
    return attach(typed.drop(SPEED), means, [ATHLETE, "event_year"], how="left", null_safe=True)


# Reference SQL (DuckDB): every result against all years of its athlete.
EXPONENTIAL_MEAN_SPEED_SQL = f"""
WITH y AS (SELECT athlete_id, event_year, sum(CAST(athlete_avg_speed AS DOUBLE)) AS total, count(athlete_avg_speed) AS n
           FROM ({sql_parts.SPEED_RESULTS}) WHERE event_year IS NOT NULL GROUP BY ALL),
m AS (SELECT a.athlete_id, a.event_year,
             sum(b.total * pow(0.5, a.event_year - b.event_year)) / nullif(sum(b.n * pow(0.5, a.event_year - b.event_year)), 0) AS mean
      FROM y a JOIN y b ON a.athlete_id IS NOT DISTINCT FROM b.athlete_id AND b.event_year <= a.event_year GROUP BY ALL)
SELECT r.result_id, r.athlete_id, r.event_year, m.mean AS exponential_mean
FROM race_results r LEFT JOIN m ON m.athlete_id IS NOT DISTINCT FROM r.athlete_id AND m.event_year = r.event_year
"""
