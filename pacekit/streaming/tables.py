"""Streaming sinks that keep a keyed table current, and their readers.

Spark's file sink is exactly-once but append-only. Results that change over time
(a running mean, the latest posting of an athlete) are therefore appended as
*changes*: every micro-batch writes the new values of the keys it touched, with
its batch id. The current table is the newest row of every key. A batch that is
replayed after a failure appends identical rows again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


def append_changes(path: str):
    """A foreachBatch function appending each batch, with its id, to ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def read_changes(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All changes written to ``path``.

    ``schema`` (the stream's rows, without ``batch_id``) lets a table that no batch has
    written yet, as on a first run over an empty landing folder, read as empty.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).withColumn(BATCH, F.lit(None).cast("long"))


def current_version(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key in a table of changes (NULL keys are keys too)."""
    keys = list(keys)
    values = [c for c in changes.columns if c != BATCH and c not in keys]
    newest = F.max(F.struct(BATCH, F.struct(*values).alias("row")))["row"].alias("newest")
    return changes.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"newest.{c}") for c in values])


def read_current(
    spark: SparkSession, changes_path: str, keys: Sequence[str], schema: T.StructType | None = None
) -> DataFrame:
    return current_version(read_changes(spark, changes_path, schema), keys)


def _start(writer, available_now: bool, *path: str) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(*path)


def start_keyed(stream: DataFrame, changes_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run an aggregating stream in update mode into a table of changes."""
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _start(writer.foreachBatch(append_changes(changes_path)), available_now)


def start_append(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run an append-only stream into a Parquet table with the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(writer, available_now, table_path)
