"""Turn raw documents into packed training sequences, one written table per stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on everything the stage
before it kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit.llm import credentials, decontamination, near_duplicates, packing, quality
from pacekit.llm.vocabulary import tokenizer_path
from pacekit.operators.lookup import attach, stage
from pacekit.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in ``dropped``; rows without one stay."""
    marked = attach(docs, dropped.select(key, F.lit(True).alias("__dropped")).distinct(), [key], how="left")
    return marked.where("__dropped IS NULL").drop("__dropped")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model, fitted to the labelled ones, rejects."""
    return quality.good_documents(docs, quality.fit_quality(docs, read_table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, or any where none has an id.

    Rows are told apart by a number of their own, as ids may be repeated or missing.
    """
    rows = stage(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates.near_duplicate_groups(rows, key="__row")
    placed = stage(groups.join(rows.select("__row", "doc_id"), "__row"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__row"))["__row"].alias("first")
    several = placed.groupBy("component_id").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1")
    return _without(rows, placed.join(several, "component_id").where("__row <> first"), "__row").drop("__row")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats the benchmark.

    Rows are judged by their own text, which its digest stands for, as ids may be repeated or missing.
    """
    texts = docs.withColumn("__digest", F.md5("text"))
    found = decontamination.find_contamination(texts, read_table(spark, tables_dir, "benchmark"), key="__digest")
    return _without(texts, found.where(decontamination.is_contaminated()), "__digest").drop("__digest")


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the credentials in texts; all documents stay."""
    hidden = credentials.redact_secrets(docs)
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the texts into training sequences."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name)
    return docs
