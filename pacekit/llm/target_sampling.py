"""Draw the documents that look most like a target text collection, by importance resampling.

Each run of words falls into one of ``BUCKETS`` buckets by its checksum. A bucket that
is more common in the target than in the documents has a positive gain. A document's
weight is the mean gain of its runs. Gumbel noise, fixed by the document's key, is added
to the weights, and the highest scores are drawn: that samples without replacement,
each document with a probability that grows with its weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekit.llm.prefix_sums import run_checksums
from pacekit.llm.texts import map_texts, slices, text_columns
from pacekit.operators.lookup import attach, stage
from pacekit.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 1
SEED = 2024
MIN_WORDS = 20
DRAWN_PERCENT = 10
#: Scores that are counted together before they are ordered.
SCORE_BLOCK = 1024


def bucket_counts(df: DataFrame, text: str = "text", longest: int = LONGEST_RUN) -> np.ndarray:
    """How many word runs of all texts fall into each bucket.

    Every task counts for itself, and the driver gets one number for each bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, texts in slices(batch):
                for _, sums in run_checksums(texts, longest):
                    found += np.bincount(sums % BUCKETS, minlength=BUCKETS)
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], ["bucket", "n"])

    parts = text_columns(df, text, text).select(F.lit(0).alias("key"), "text").mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, one added to all counts; rounded down."""
    up = (target + 1.0) * (corpus.sum() + BUCKETS)
    return np.floor(1000 * np.log(up / ((corpus + 1.0) * (target.sum() + BUCKETS)))).astype(np.int64)


def _weigh(texts: list[str], gains: np.ndarray, longest: int) -> list:
    n_runs, total, n_words = (np.zeros(len(texts), np.int64) for _ in range(3))
    for text_of, sums in run_checksums(texts, longest):
        found = np.bincount(text_of, minlength=len(texts))
        n_words = np.maximum(n_words, found)  # runs of one word are the most
        n_runs += found
        before = np.concatenate([[0], np.cumsum(gains[sums % BUCKETS])])
        ends = np.cumsum(found)
        total += before[ends] - before[ends - found]
    return [n_words, n_runs, total // np.maximum(n_runs, 1)]


def gumbel_noise(key: Column, seed: int = SEED) -> Column:
    """A thousand times Gumbel noise that depends on the key and the seed only; rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def _places(scores: DataFrame) -> DataFrame:
    """``score`` and ``ahead``: how many rows have a higher score.

    Scores are whole thousandths of logarithms, some tens of thousands at most. Blocks of
    them are ordered first, then the scores in each block.
    """
    counts = scores.groupBy("score").agg(F.count(F.lit(1)).alias("n")).withColumn("block", F.floor(F.col("score") / SCORE_BLOCK))
    before = (Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(F.sum("n").alias("n")).select("block", F.coalesce(
        F.sum("n").over(Window.orderBy(F.desc("block")).rowsBetween(*before)), F.lit(0)).alias("higher"))
    inside = F.sum("n").over(Window.partitionBy("block").orderBy(F.desc("score")).rowsBetween(*before))
    return attach(counts, blocks, ["block"]).select(
        "score", (F.col("higher") + F.coalesce(inside, F.lit(0))).alias("ahead"))


def sample_like(df: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
                percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, longest: int = LONGEST_RUN,
                seed: int = SEED) -> DataFrame:
    """Return ``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row.

    ``percent`` of the rows with at least ``min_words`` words are drawn: those with the highest
    scores, ties to the smaller key. ``rank`` counts them from 1 and is null for the others.
    ``n_features`` counts the runs of 1 to ``longest`` words. Null and empty texts have none and
    weigh 0. Rows with a null key have no score and aren't drawn or counted. Rows that share a key
    count one by one. An empty ``df`` gives an empty table; with an empty ``target``, rare words weigh most.
    """
    gains = bucket_gains(bucket_counts(target, target_text, longest), bucket_counts(df, text, longest))
    weighed = map_texts(df, key, text, "n_words long, n_features long, weight long",
                        lambda: lambda texts: _weigh(texts, gains, longest)).withColumnRenamed(key, "key")
    scored = stage(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("key"), seed)), "scores")
    able = scored.where((F.col("n_words") >= min_words) & F.col("score").isNotNull())
    n_drawn = percent * able.count() // 100
    placed = attach(scored, _places(able), ["score"], how="left")
    near = (F.col("ahead") < n_drawn) & (F.col("n_words") >= min_words)
    # Noise spreads the scores: no single one holds more than about a row in 2,000.
    rank = F.col("ahead") + F.row_number().over(Window.partitionBy("score").orderBy("key"))
    drawn = placed.where(near).withColumn("rank", rank.cast("long"))
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    rest = placed.where(~F.coalesce(near, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).select(F.col("key").alias(key), "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those that resemble the benchmark most being the likeliest."""
    return sample_like(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
