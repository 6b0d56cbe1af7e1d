"""Spread records over weighted shards by rendezvous hashing.

Every shard draws a score for a record from a hash of the record's key and the
shard's number; the highest score wins. A shard's chance is proportional to its
weight. Adding a shard changes only the records that the new one wins, and
removing one moves only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekit.operators.lookup import attach, stage
from pacekit.sources.tables import read_table

SHARDS = 8


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that wins a key; equal keys, and all null keys, go to one shard.

    With u uniform in (0, 1], -weight / ln(u) is the score of a shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("shards need positive weights")

    def score(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights)]))["shard"]


def number_within(df: DataFrame, group: str, out: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, however large a group is.

    The rows are written once, with the task and position they were written
    from. Rows of one group and task are numbered by a window, and counts per
    group and task say where each task starts. So no task orders more rows than
    one task has written. Null is a group of its own.
    """
    placed = stage(df.withColumns({"__task": F.spark_partition_id(), "__at": F.monotonically_increasing_id()}), "numbered")
    before = Window.partitionBy(group).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(group, "__task").agg(F.count(F.lit(1)).alias("__rows")).select(
        group, "__task", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    inside = F.row_number().over(Window.partitionBy(group, "__task").orderBy("__at"))
    numbered = attach(placed.withColumn("__within", inside), starts, [group, "__task"], null_safe=True)
    return numbered.withColumn(out, F.col("__start") + F.col("__within") - 1).drop("__task", "__at", "__within", "__start")


def sharded_documents(spark, tables_dir: str, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one shard more."""
    text = F.coalesce("text", F.lit(""))
    placed = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return number_within(placed, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
