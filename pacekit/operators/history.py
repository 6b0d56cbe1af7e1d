"""Per-entity histories: running counts, previous values and running means.

Each entity's rows are ordered by a period (a year, NULL first) and a unique
tie-break. Ordinary entities take one window, so one shuffle. Entities with more
rows than ``pacekit.hotGroupRows`` - say the group of results without an athlete
id - would put too many rows into one task. Their rows are range-partitioned by
entity, period and tie-break into ranges of about equal row count. A window orders
each range by itself, and a summary of the ranges carries counts and last values
from one to the next. Both ways give equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekit.operators.lookup import attach, stage
from pacekit.operators.ranking import hot_groups, split_hot

_RANGE = "__range"


def history(
    df: DataFrame,
    entity: str | list[str],
    period: str,
    tiebreak: str,
    value: str | None = None,
    counted: str | None = None,
    running_count: str | None = None,
    previous: str | None = None,
    change: str | None = None,
    running_mean: str | None = None,
    mean_value: Column | None = None,
    period_means: str | None = None,
    totals: dict[str, Column] | None = None,
) -> DataFrame:
    """Add history columns to every row of ``df``.

    Rows of one ``entity`` (a column, or a list of columns; NULL is an entity of
    its own) are ordered by ``period`` ascending with NULL first, then by the
    unique ``tiebreak`` ascending.

    * ``running_count``: rows so far (this one included) whose ``counted`` is non-NULL.
    * ``previous``: ``value`` of the row just before (NULL on the first row).
    * ``change``: ``value`` - ``previous``.
    * ``running_mean``: mean of non-NULL ``value`` over rows whose period is at
      most this row's; rows of one period share it, and a NULL period sees only
      NULL-period rows. ``mean_value`` replaces ``value`` here, e.g. to average
      only some rows by masking the others with NULL.
    * ``period_means``: a map from each period that is not NULL to the entity's mean of the same
      values in it; periods without a value have no entry.
    * ``totals``: aggregates over all rows of the entity, by column name. They are computed
      where the entity's rows already lie in order, so they need no table and join of their own.
    """
    totals = totals or {}
    entity = [entity] if isinstance(entity, str) else list(entity)
    averaged = F.col(value) if mean_value is None and value else mean_value
    before = previous or ("__previous" if change else None)
    order = [F.col(period).asc_nulls_first(), F.col(tiebreak).asc()]

    def finished(rows: DataFrame) -> DataFrame:
        if change:
            rows = rows.withColumn(change, F.col(value) - F.col(before))
        return rows.drop("__previous")

    def known_means() -> Column:
        known = F.col(period).isNotNull() & F.col("__mean").isNotNull()
        return F.collect_set(F.when(known, F.struct(period, "__mean")))

    def plain(rows: DataFrame) -> DataFrame:
        by_row = Window.partitionBy(*entity).orderBy(*order)
        whole = by_row.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        new = {name: total.over(whole) for name, total in totals.items()}
        if running_count:
            new[running_count] = F.count(counted).over(by_row.rowsBetween(Window.unboundedPreceding, 0))
        if before:
            new[before] = F.lag(value).over(by_row)
        by_period = Window.partitionBy(*entity).orderBy(order[0])
        if running_mean:
            new[running_mean] = F.avg(averaged).over(by_period.rangeBetween(Window.unboundedPreceding, 0))
        if period_means:
            new["__mean"] = F.avg(averaged).over(by_period.rangeBetween(0, 0))
        rows = rows.withColumns(new)
        if period_means:
            rows = rows.withColumn(period_means, F.map_from_entries(known_means().over(whole))).drop("__mean")
        return finished(rows)

    def in_ranges(rows: DataFrame) -> DataFrame:
        ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = stage(rows.repartitionByRange(ranges, *[F.col(e) for e in entity], *order)
                     .withColumn(_RANGE, F.spark_partition_id()), "history_ranges")
        if running_mean:
            sums = rows.groupBy(*entity, period).agg(F.sum(averaged.cast("double")).alias("s"), F.count(averaged).alias("n"))
            so_far = Window.partitionBy(*entity).orderBy(order[0]).rowsBetween(Window.unboundedPreceding, 0)
            n = F.sum("n").over(so_far)
            means = sums.select(*entity, period, F.when(n > 0, F.sum("s").over(so_far) / n).alias(running_mean))
            rows = attach(rows, means, [*entity, period], null_safe=True)
        if totals:
            whole = rows.groupBy(*entity).agg(*[total.alias(name) for name, total in totals.items()])
            rows = attach(rows, whole, entity, null_safe=True)
        if period_means:
            means = rows.groupBy(*entity, period).agg(F.avg(averaged).alias("__mean"))
            maps = means.groupBy(*entity).agg(F.map_from_entries(known_means()).alias(period_means))
            rows = attach(rows, maps, entity, null_safe=True)
        if not (running_count or before):
            return rows.drop(_RANGE)
        position = F.struct(F.col(period), F.col(tiebreak))
        parts = rows.groupBy(*entity, _RANGE).agg(
            F.count(counted if counted else F.lit(None)).alias("n"),
            F.max(F.struct(position.alias("at"), F.col(value or tiebreak).alias("v"))).alias("last"))
        by_range = Window.partitionBy(*entity).orderBy(_RANGE)
        parts = parts.select(
            *entity, _RANGE, F.lag("last.v").over(by_range).alias("__last_before"),
            F.coalesce(F.sum("n").over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__n_before"))
        inside = Window.partitionBy(*entity, _RANGE).orderBy(*order)
        new = {}
        if running_count:
            new["__n"] = F.count(counted).over(inside.rowsBetween(Window.unboundedPreceding, 0))
        if before:
            new |= {"__first": F.row_number().over(inside) == 1, "__lag": F.lag(value).over(inside)}
        rows = attach(rows.withColumns(new), parts, [*entity, _RANGE], null_safe=True)
        if running_count:
            rows = rows.withColumn(running_count, F.col("__n_before") + F.col("__n"))
        if before:
            rows = rows.withColumn(before, F.when(F.col("__first"), F.col("__last_before")).otherwise(F.col("__lag")))
        return finished(rows.drop(_RANGE, "__n", "__first", "__lag", "__last_before", "__n_before"))

    hot = hot_groups(df, entity)
    if hot is None:
        return plain(df)
    ordinary, busy = split_hot(df, entity, hot)
    return plain(ordinary).unionByName(in_ranges(busy))
