"""How long athletes stay in the sport, and who takes part."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekit.schema import ATHLETE


def career_survival(raw: DataFrame, idle_years: int = 3) -> DataFrame:
    """Estimated share of careers that last longer than each number of years (Kaplan-Meier).

    A career has ended if its athlete has been away for ``idle_years`` or more at the data's last year.
    Others may go on: they count as at risk up to their length, but never as ended.
    """
    spans = raw.dropna(subset=[ATHLETE, "event_year"]).groupBy(ATHLETE).agg(
        F.min("event_year").alias("first"), F.max("event_year").alias("last"))
    # One row for each first and last year: few enough to order in one task, however many athletes.
    spans = spans.groupBy("first", "last").agg(F.count(F.lit(1)).alias("athletes"))
    newest = F.max("last").over(Window.partitionBy())
    gone = F.when(F.col("last") <= newest - idle_years, F.col("athletes")).otherwise(0)
    lengths = spans.withColumn("gone", gone).groupBy((F.col("last") - F.col("first")).alias("career_years")).agg(
        F.sum("athletes").alias("athletes"), F.sum("gone").alias("ended"))
    longer = Window.orderBy(F.desc("career_years"))
    risks = lengths.withColumn("at_risk", F.sum("athletes").over(longer))
    lasting = F.collect_list(1 - F.col("ended") / F.col("at_risk")).over(Window.orderBy("career_years"))
    return risks.select("career_years", "at_risk", "ended", F.aggregate(
        lasting, F.lit(1.0), lambda product, share: product * share).alias("survival"))


def participation_subtotals(raw: DataFrame) -> DataFrame:
    """Results and distinct athletes by year, country and gender, with all subtotals.

    ``level`` names the columns that a row is for, comma-joined; the others are NULL there. A
    NULL in a named column stands for results without that value. Countries and genders compare
    trimmed and in upper case.

    Each athlete's entries meet in one task, where one of them is marked to stand for the athlete in each subtotal. So
    athletes are counted by adding up marks, and no entry is repeated for each subtotal.
    """
    by = ["event_year", "athlete_country", "athlete_gender"]
    cleaned = raw.select("event_year", *[F.upper(F.trim(c)).alias(c) for c in by[1:]], ATHLETE)
    entries = cleaned.groupBy(*by, ATHLETE).agg(F.count(F.lit(1)).alias("n")).repartition(ATHLETE)
    marks = [f"first_{i}" for i in range(2 ** len(by))]  # in the order of grouping_id, whose bits name the columns left out
    for i, mark in enumerate(marks):
        kept = [c for at, c in enumerate(reversed(by)) if not i >> at & 1][::-1]
        place = F.row_number().over(Window.partitionBy(ATHLETE, *kept).orderBy(*[c for c in by if c not in kept], "n"))
        entries = entries.withColumn(mark, (F.col(ATHLETE).isNotNull() & (place == 1)).cast("long"))
    cells = entries.groupBy(*by).agg(F.sum("n").alias("n"), *[F.sum(m).alias(m) for m in marks])
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by])
    athletes = F.get(F.array(*[F.sum(m) for m in marks]), F.grouping_id().cast("int"))
    return cells.cube(*by).agg(level.alias("level"), F.sum("n").alias("results"), athletes.alias("athletes")).select(
        "level", *by, "results", "athletes")


# Reference SQL (DuckDB): every career length with all careers at least as long.
CAREER_SURVIVAL_SQL = """
WITH s AS (SELECT min(event_year) AS first, max(event_year) AS last FROM race_results
           WHERE athlete_id IS NOT NULL AND event_year IS NOT NULL GROUP BY athlete_id),
c AS (SELECT last - first AS career_years, last <= (SELECT max(last) FROM s) - 3 AS gone FROM s),
k AS (SELECT a.career_years, (SELECT count(*) FROM c b WHERE b.career_years >= a.career_years) AS at_risk,
             count(*) FILTER (WHERE gone) AS ended FROM c a GROUP BY a.career_years)
SELECT career_years, at_risk, ended,
       (SELECT product(1 - b.ended / b.at_risk) FROM k b WHERE b.career_years <= a.career_years) AS survival
FROM k a
"""

# Reference SQL (DuckDB): one plain aggregation for each level.
PARTICIPATION_SUBTOTALS_SQL = "WITH t AS (SELECT * REPLACE (upper(trim(athlete_country, ' ')) AS athlete_country, " \
    "upper(trim(athlete_gender, ' ')) AS athlete_gender) FROM race_results)\n" + "\nUNION ALL ".join(
        "SELECT '{}' AS level, {}, count(*) AS results, count(DISTINCT athlete_id) AS athletes FROM t {}".format(
            ",".join(c for c in by if c),
            ", ".join(f"{c} AS {c}" if c else f"NULL AS {name}" for c, name in zip(by, ("event_year", "athlete_country", "athlete_gender"))),
            "GROUP BY " + ", ".join(c for c in by if c) if any(by) else "")
        for by in [(y, c, g) for y in ("event_year", "") for c in ("athlete_country", "") for g in ("athlete_gender", "")])
