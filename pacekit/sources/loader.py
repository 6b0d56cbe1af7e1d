"""Incremental, restartable loading of landed CSV result files into tables.

Each run loads only files that no earlier run committed. A run reads the lines
twice: once for the files' headers, and once to write its rows and refused lines,
tagged with a fresh batch id. It then commits by appending ``(file_name, batch)``
rows to a manifest. Readers only see rows whose (file, batch) pair is in the
manifest, so a run that dies half way leaves nothing visible, and running again
over the same files adds no rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacekit.operators.lookup import sized_for_broadcast
from pacekit.sources.landed import (
    REFUSED_SCHEMA, ROW_SCHEMA, classify_lines, file_headers, parsed_lines, stripped_lines,
)

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("accepted", T.BooleanType()),
     T.StructField("batch", T.StringType())]
)


@dataclass(frozen=True)
class LoadedTables:
    """Locations of the parsed lines, partitioned by batch and reason of refusal, and of the manifest."""

    lines: str
    manifest: str


def committed_files(spark: SparkSession, tables: LoadedTables) -> DataFrame | None:
    """The manifest of committed files, or None before the first commit."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(tables.manifest)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def load_result_files(lines: DataFrame, tables: LoadedTables) -> str | None:
    """Load the files of ``lines`` not yet committed; return the batch id, or None."""
    spark = lines.sparkSession
    done = committed_files(spark, tables)
    if done is not None:
        names, small = sized_for_broadcast(done.select("file_name").distinct())
        lines = lines.join(F.broadcast(names) if small else names, "file_name", "left_anti")
    headers, small = sized_for_broadcast(file_headers(stripped_lines(lines)))
    if headers.isEmpty():
        return None
    batch = uuid.uuid4().hex
    parsed = parsed_lines(classify_lines(lines, headers, small))
    parsed.withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("batch", "reason").parquet(tables.lines)
    files = headers.select("file_name", "accepted", F.lit(batch).alias("batch"))
    files.write.mode("append").parquet(tables.manifest)
    return batch


def _committed(spark: SparkSession, tables: LoadedTables) -> DataFrame:
    """All committed lines; a filter on ``reason`` then reads only the partitions it needs."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(tables.manifest).select("file_name", "batch")
    names, small = sized_for_broadcast(manifest)
    schema = T.StructType([*ROW_SCHEMA.fields, REFUSED_SCHEMA["line"], T.StructField("batch", T.StringType()),
                           REFUSED_SCHEMA["reason"]])
    data = spark.read.schema(schema).parquet(tables.lines)
    return data.join(F.broadcast(names) if small else names, ["file_name", "batch"], "left_semi")


def read_loaded_rows(spark: SparkSession, tables: LoadedTables) -> DataFrame:
    """Committed typed rows: file_name, line_no and the 13 result columns."""
    return _committed(spark, tables).where("reason IS NULL").select(*ROW_SCHEMA.names)


def read_refused_lines(spark: SparkSession, tables: LoadedTables) -> DataFrame:
    """Committed refused lines: file_name, line_no, reason, line."""
    return _committed(spark, tables).where("reason IS NOT NULL").select(*REFUSED_SCHEMA.names)
