"""Ranks and percent ranks within groups, safe for hot groups.

A window over the rows of a group sorts the whole group in one task, so a hot
group (one event holding a large share of all results) becomes a straggler.
The operators therefore first find the *hot* groups: those with more rows than
``pacekit.hotGroupRows``. There are at most rows / bound of them, so the list
is small and broadcast.

* Rows of ordinary groups are ranked with a window over their rows: one shuffle
  by group, and for top-k filters Spark limits each group before the shuffle.
* Rows of hot groups are ranked from value counts. The rank of a row only
  depends on how many rows of its group hold a greater value, so rows are
  counted per (group, value) with map-side partial aggregation. The distinct
  values are then cut into sub-ranges: a window over per-sub-range counts and a
  window inside each sub-range give the rows ahead of every value, so no task
  orders all values of a hot group. The rank is attached back by (group,
  value), NULL-safely.

Both paths equal ``rank()`` / ``percent_rank()`` over the rows exactly; NULL
group keys form a group of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekit.operators.lookup import attach, materialize_counted, sized_for_broadcast, stage
from pacekit.operators.subrange import with_sub_range
from pacekit.settings import hot_group_rows

DEFAULT_SPLIT = 4096
_VB = "__value_range"


def _ordered_counts(
    df: DataFrame, keys: Sequence[str], value: str, descending: bool, split: int, split_above: int | None
) -> DataFrame:
    """Per (keys, value): rows of the group ordered strictly before it (``__before``) and group rows (``__n``).

    Values are counted once and the counts written to the checkpoint folder,
    so the input is read once. When there are at most ``split_above`` counted
    (group, value) pairs (default: the hot-group bound), no group can be hot and
    one window over each group's distinct values does the job. Above it the
    values are cut into sub-ranges of ``value``: a window over per-sub-range
    counts (at most ``split`` + 2 rows per group) gives the rows before each
    sub-range, and a window inside each sub-range gives the rest. So no task
    orders all distinct values of a hot group, and the counts are exact for any
    split.
    """
    keys = list(keys)
    bound = hot_group_rows(df.sparkSession) if split_above is None else split_above
    counts, pairs = materialize_counted(df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__rows")), "value_counts")
    if pairs <= bound:
        split = 1
    if descending:
        by_value, by_range = F.col(value).desc_nulls_last(), F.col(_VB).desc_nulls_last()
    else:
        by_value, by_range = F.col(value).asc_nulls_first(), F.col(_VB).asc_nulls_first()
    earlier = Window.unboundedPreceding, -1
    group = Window.partitionBy(*keys)
    if split <= 1:
        before = F.coalesce(F.sum("__rows").over(group.orderBy(by_value).rowsBetween(*earlier)), F.lit(0))
        return counts.select(*keys, value, before.alias("__before"), F.sum("__rows").over(group).alias("__n"))
    counts = with_sub_range(counts, value, split, _VB)
    ranges = counts.groupBy(*keys, _VB).agg(F.sum("__rows").alias("__range_rows")).select(
        *keys,
        _VB,
        F.coalesce(F.sum("__range_rows").over(group.orderBy(by_range).rowsBetween(*earlier)), F.lit(0)).alias(
            "__before_range"
        ),
        F.sum("__range_rows").over(group).alias("__n"),
    )
    inside = Window.partitionBy(*keys, _VB).orderBy(by_value).rowsBetween(*earlier)
    counts = counts.withColumn("__before_inside", F.coalesce(F.sum("__rows").over(inside), F.lit(0)))
    joined = attach(counts, ranges, [*keys, _VB], null_safe=True)
    return joined.select(*keys, value, (F.col("__before_range") + F.col("__before_inside")).alias("__before"), "__n")


def rank_lookup(
    df: DataFrame, keys: Sequence[str], value: str, out: str, split: int = DEFAULT_SPLIT,
    split_above: int | None = None,
) -> DataFrame:
    """One row per (keys, value): 1 + rows of the group with a greater value.

    NULL values rank after every non-NULL value, tied with each other; a group
    whose values are all NULL ranks every row 1.
    """
    before = _ordered_counts(df, keys, value, True, split, split_above)
    return before.select(*keys, value, (F.col("__before") + 1).cast("int").alias(out))


def group_medians(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """One row per group: ``n`` and the exact median of ``value`` (never NULL), the mean of the middle two if ``n`` is even.

    No task holds or orders all values of a hot group.
    """
    ordered = _ordered_counts(df, keys, value, False, DEFAULT_SPLIT, None)

    def at(place: str):  # the greatest value with at most that many rows before it
        return F.max(F.when(F.col("__before") <= F.expr(place), F.col(value)))

    return ordered.groupBy(*keys).agg(
        F.max("__n").alias("n"), ((at("(__n - 1) div 2") + at("__n div 2")) / 2).alias(out))


def hot_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """The groups of ``keys`` holding more rows than the hot-group bound, or None."""
    bound = hot_group_rows(df.sparkSession)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    hot, rows = materialize_counted(sizes.filter(F.col("__n") > bound).select(*keys), "hot_groups")
    return None if rows == 0 else hot


def split_hot(df: DataFrame, keys: Sequence[str], hot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ordinary groups and rows of hot groups (keys matched NULL-safely)."""
    keys = list(keys)
    hot, small = sized_for_broadcast(hot, materialized=True)
    renamed = hot.withColumnsRenamed({k: f"__hot_{i}" for i, k in enumerate(keys)})
    right = F.broadcast(renamed) if small else renamed
    cond = None
    for i, k in enumerate(keys):
        term = F.col(k).eqNullSafe(F.col(f"__hot_{i}"))
        cond = term if cond is None else cond & term
    return df.join(right, cond, "left_anti"), df.join(right, cond, "left_semi")


def _ranked(df, keys, out, window_rank, lookup, k=None):
    """Rank ordinary groups with ``window_rank`` and hot groups with ``lookup``."""
    keys = list(keys)
    hot = hot_groups(df, keys)
    if hot is None:
        ordinary, busy = df, None
    else:
        ordinary, busy = split_hot(df, keys, hot)
    ranked = ordinary.withColumn(out, window_rank)
    if k is not None:
        ranked = ranked.filter(F.col(out) <= k)
    if busy is None:
        return ranked
    table = lookup(busy)
    if k is not None:
        table = table.filter(F.col(out) <= k)
    return ranked.unionByName(attach(busy, table, [*keys, table.columns[len(keys)]], null_safe=True))


def rank_within(df: DataFrame, keys: Sequence[str], value: str, out: str = "rank") -> DataFrame:
    """Add ``out`` = rank of ``value`` within ``keys``, greatest first, ties sharing a rank.

    NULL values rank after every non-NULL value, tied with each other. Group
    keys match NULL-safely: rows with NULL keys form their own group.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc_nulls_last())
    return _ranked(df, keys, out, F.rank().over(w), lambda busy: rank_lookup(busy, keys, value, out))


def percent_rank_lookup(
    df: DataFrame, keys: Sequence[str], value: str, out: str, split: int = DEFAULT_SPLIT,
    split_above: int | None = None,
) -> DataFrame:
    """One row per (keys, value): (r - 1) / (n - 1), ascending with NULLs first.

    r = 1 + rows of the group with a smaller value (NULL smaller than any number),
    n = rows of the group; a single-row group gets 0.
    """
    before = _ordered_counts(df, keys, value, False, split, split_above)
    n = F.col("__n")
    pct = F.when(n > 1, F.col("__before") / (n - 1)).otherwise(F.lit(0.0))
    return before.select(*keys, value, pct.cast("double").alias(out))


def percent_rank_within(df: DataFrame, keys: Sequence[str], value: str, out: str = "percent_rank") -> DataFrame:
    """Add ``out`` = percent rank of ``value`` within ``keys``, smallest first, NULL lowest."""
    w = Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_first())
    return _ranked(df, keys, out, F.percent_rank().over(w), lambda busy: percent_rank_lookup(busy, keys, value, out))


def top_k_with_ties(df: DataFrame, keys: Sequence[str], value: str, k: int = 3, out: str = "rank") -> DataFrame:
    """Rows ranked <= k within their group, ties included (a group may give more than k).

    For ordinary groups Spark plans the rank filter as a per-group limit before
    the shuffle; for hot groups the rank lookup is cut to ranks <= k before the
    join, so the join partner holds a handful of values per group.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc_nulls_last())
    return _ranked(df, keys, out, F.rank().over(w), lambda busy: rank_lookup(busy, keys, value, out), k=k)


def position_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str = "position") -> DataFrame:
    """Add ``out`` = 1, 2, 3 ... within ``keys`` (NULL is a group) by ``order``, which must leave no ties.

    For few and large groups. The rows are sorted by key and order into ranges,
    each numbered by itself; counts per group and range say where a range starts.
    So no task orders more than one range, however large a group is.
    """
    keys = list(keys)
    ranged = stage(df.repartitionByRange(*keys, *order).withColumn("__range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*keys, "__range").agg(F.count(F.lit(1)).alias("__n")).select(
        *keys, "__range", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    inside = F.row_number().over(Window.partitionBy(*keys, "__range").orderBy(*order))
    placed = attach(ranged.withColumn("__inside", inside), starts, [*keys, "__range"], null_safe=True)
    return placed.withColumn(out, (F.col("__before") + F.col("__inside")).cast("int")).drop(
        "__range", "__inside", "__before")
