"""Parquet tables of a data folder, and writing job outputs as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet`` (file or folder)."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_table(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Write ``df`` as a Parquet table at a new ``path`` and return the written table.

    The path must not exist yet; jobs write each run to a fresh folder, so a
    failed run never leaves a half-replaced table behind.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
