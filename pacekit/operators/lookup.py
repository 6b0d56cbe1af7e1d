"""Attach a per-key lookup (an aggregate of the data) back onto the rows.

Every enrichment in the race analysis is a many-to-one join of the rows to an
aggregate of themselves. ``attach`` makes that join safe at scale:

1. The lookup is written as a table into the shared checkpoint folder, so it
   is computed once and survives executor loss; its exact row count is
   observed while it is written, so sizing it costs no second pass.
2. Only a lookup whose size is within ``pacekit.broadcast.maxRows`` and
   ``pacekit.broadcast.maxBytes`` is broadcast; the big side then streams through
   a hash join with no shuffle.
   A larger lookup is joined with an ordinary shuffle join, where adaptive
   execution can split skewed keys.
3. Keys may be matched NULL-safely (NULL equals NULL), which several jobs need.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacekit.settings import broadcast_max_bytes, broadcast_max_rows, fresh_location


def materialize(df: DataFrame, name: str = "lookup") -> DataFrame:
    """Compute a DataFrame once into the shared checkpoint folder and cut its lineage.

    The result is written as a Parquet table (computed once, columnar, with
    exact size statistics for the planner) rather than an RDD checkpoint, whose
    eager form computes its input twice.
    """
    return stage(df, name)


def materialize_counted(df: DataFrame, name: str = "lookup") -> tuple[DataFrame, int]:
    """Like :func:`materialize`, also returning the row count.

    The count is an observed metric of the write itself (one job, one pass),
    gathered in the write's own stage, so retried tasks are counted once.
    """
    observation = Observation(f"{name}_rows_{uuid.uuid4().hex[:12]}")
    written = stage(df.observe(observation, F.count(F.lit(1)).alias("rows")), name)
    return written, observation.get["rows"]


def value_bytes(value: Column, kind: T.DataType) -> Column:
    """About how many bytes a value takes in memory: the contents of texts and lists, 8 for anything else."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(value) + 8
    elif isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, (T.StringType, T.BinaryType, T.ArrayType, T.StructType, T.MapType)):
            size = F.aggregate(value, F.lit(8).cast("long"), lambda n, x: n + value_bytes(x, kind.elementType))
        else:
            size = F.size(value) * 8 + 8
    elif isinstance(kind, T.StructType):
        size = sum((value_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(8))
    elif isinstance(kind, T.MapType):
        size = (value_bytes(F.map_keys(value), T.ArrayType(kind.keyType))
                + value_bytes(F.map_values(value), T.ArrayType(kind.valueType)))
    else:
        return F.lit(8).cast("long")
    return F.coalesce(size.cast("long"), F.lit(8))


def _size(df: DataFrame) -> list[Column]:
    width = sum((value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(0))
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")]


def sized_for_broadcast(
    lookup: DataFrame, max_rows: int | None = None, materialized: bool = False
) -> tuple[DataFrame, bool]:
    """Materialize a lookup and report whether its rows and bytes allow a broadcast.

    Pass ``materialized=True`` for a lookup that was already written. A new one
    is measured while it is written.
    """
    spark = lookup.sparkSession
    if materialized:
        found = lookup.agg(*_size(lookup)).first().asDict()
    else:
        observation = Observation(f"lookup_size_{uuid.uuid4().hex[:12]}")
        lookup = stage(lookup.observe(observation, *_size(lookup)), "lookup")
        found = observation.get
    bound = broadcast_max_rows(spark) if max_rows is None else max_rows
    return lookup, found["rows"] <= bound and found["bytes"] <= broadcast_max_bytes(spark)


def attach(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    max_rows: int | None = None,
    materialized: bool = False,
    small: bool | None = None,
) -> DataFrame:
    """Join ``lookup`` (one row per key) onto ``df`` by ``keys``.

    The result keeps ``df``'s columns in place followed by the lookup's value
    columns. ``how`` is ``inner``, ``left`` or, to keep only rows without a partner,
    ``left_anti``. With ``null_safe`` a NULL key
    matches a NULL key; otherwise rows with a NULL key find no partner.
    A caller that already checked the lookup's size passes ``small`` (and
    ``materialized``) to skip the check.
    """
    keys = list(keys)
    if small is None:
        lookup, small = sized_for_broadcast(lookup, max_rows, materialized)
    renamed = {k: f"__lookup_{i}" for i, k in enumerate(keys)}
    right = lookup.withColumnsRenamed(renamed)
    if small:
        right = F.broadcast(right)
    cond = None
    for k, rk in renamed.items():
        term = F.col(k).eqNullSafe(F.col(rk)) if null_safe else F.col(k) == F.col(rk)
        cond = term if cond is None else cond & term
    return df.join(right, cond, how).drop(*renamed.values())


def _write(df: DataFrame, name: str) -> str:
    path = fresh_location(df.sparkSession, "stages", name)
    df.write.mode("errorifexists").parquet(path)
    return path


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write an intermediate result as a Parquet table in the shared checkpoint folder.

    Later steps read it back with column pruning and without recomputing its
    lineage; the written table also survives the loss of executors.
    """
    return df.sparkSession.read.parquet(_write(df, name))


class Turns:
    """Written tables that replace each other, as in a fit that repeats until it is stable.

    Each new table removes those written more than ``keep`` tables ago, so a long
    fit takes no more storage than a short one. Only tables that this object wrote
    itself are removed.
    """

    def __init__(self, name: str, keep: int = 1):
        self.name, self.keep, self._written = name, keep, []

    def stage(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        self._written.append(_write(df, self.name))
        self.trim(spark, self.keep)
        return spark.read.parquet(self._written[-1])

    def trim(self, spark, keep: int = 0) -> None:
        """Remove all tables but the newest ``keep``."""
        while len(self._written) > keep:
            path = spark._jvm.org.apache.hadoop.fs.Path(self._written.pop(0))
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
