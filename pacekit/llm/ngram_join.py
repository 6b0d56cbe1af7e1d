"""Join documents whose sets of word n-grams agree almost wholly, without losing a link.

The join is a prefix filter over a fixed order of all n-grams. Two sets of which
``percent`` percent agree differ in few n-grams, at most ``spare`` for a set of a given
size. So of any ``spare`` + 1 separate marks that a set takes from its n-grams, one stands
on n-grams that both sets have. It is enough to index the first ``spare`` + 1.

What makes a mark depends on how frequent the n-gram is:

* An n-gram with a rare word is a mark by itself. These come first in the order.
* Of n-grams of frequent words, many texts have the same. They are split into
  classes by their hash, and all that a set has of one class make one mark together. That
  takes a longer prefix of the set, but unrelated texts hardly ever share such a combination.

How many classes there are depends on the size of the sets. A set also takes the marks
that larger partners use. Sets that share a mark are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.llm.linking import similar_groups
from pacekit.llm.shingles import mix, shingle_sets, word_hashes
from pacekit.llm.texts import slices, text_columns
from pacekit.sources.tables import read_table

NGRAM_WORDS = 3
MIN_PERCENT = 90
#: A word said more often than this, in all texts together, is frequent. So at most this many texts share an n-gram with a rare one.
RARE_UP_TO = 16
#: Words are counted by the first bits of their hashes, which bounds the table of frequent words.
SLOT_BITS = 22
FREQUENT = np.uint64(1 << 63)
FEWEST_CLASSES = 32


def word_slots(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def frequent_slots(df: DataFrame, text: str = "text") -> np.ndarray:
    """Which slots hold frequent words, counted over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for _, texts in slices(batch):
                slots, n = np.unique(word_slots(word_hashes(texts)[0]), return_counts=True)
                found[slots] += n
        seen = np.flatnonzero(found)
        for i in range(0, len(seen), 100_000):
            part = seen[i : i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(found[part])], ["slot", "n"])

    parts = text_columns(df, text, text).select(F.lit(0).alias("key"), "text").mapInArrow(count, "slot long, n long")
    counts = parts.groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") > RARE_UP_TO)
    bits = F.bit_or(F.expr("shiftleft(1, int(slot % 32))")).alias("bits")
    words = np.zeros(1 << SLOT_BITS - 5, np.int32)
    for word, value in counts.groupBy(F.expr("slot div 32").alias("word")).agg(bits).collect():
        words[word] = value
    return np.unpackbits(words.astype("<i4").view(np.uint8), bitorder="little").astype(bool)


def ngram_sets(texts: list[str], frequent: np.ndarray, size: int = NGRAM_WORDS) -> list[np.ndarray]:
    """Ascending hashes of each text's n-grams; those of frequent words only have the first bit set, so they come last."""
    def weigh(words: np.ndarray, runs: np.ndarray) -> np.ndarray:
        known = frequent[word_slots(words)]
        common = np.ones(len(runs), bool)
        for i in range(size):
            common &= known[i : i + len(runs)]
        return (runs & ~FREQUENT) | np.where(common, FREQUENT, np.uint64(0))

    return shingle_sets(texts, size, weigh)


def marks(ngrams: np.ndarray, percent: int = MIN_PERCENT) -> np.ndarray:
    """The marks to index a set by. Sets that share ``percent`` percent of their union have one in common.

    A set too small to differ in an n-gram and still be similar has none: only equal sets are similar to it.
    """
    n = len(ngrams)
    spare = n * (100 - percent) // percent
    if not spare:
        return np.empty(0, np.uint64)
    first_common = int(np.searchsorted(ngrams, FREQUENT))
    found = [ngrams[: min(first_common, spare + 1)]]
    left = spare + 1 - first_common
    common = ngrams[first_common:]
    if left > 0 and len(common):
        for bits in {n.bit_length(), (n * 100 // percent).bit_length()}:
            # Three times as many as the sets of this size can spoil, so that enough classes aren't empty.
            classes = max(FEWEST_CLASSES, 3 * (100 - percent) * 2 ** (bits - 1) // percent)
            of = (common & ~FREQUENT) >> np.uint64(31)
            of = of * np.uint64(classes) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
            found.append(mix(np.add.reduceat(mix(common), starts) + np.uint64(bits))[:left])
    return np.unique(np.concatenate(found))


def ngram_groups(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = NGRAM_WORDS,
                 percent: int = MIN_PERCENT) -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``component_id`` of every row.

    Two texts are linked when the sets of their runs of ``size`` words share at least ``percent``
    percent (75 or more) of their union. ``component_id`` is the smallest key that
    links lead to, the row's own included. Texts without words, null ones
    among them, are linked with nothing. Rows with a null key are in no group and
    get a null ``component_id``; rows that share a key are one document.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must lie between 75 and 100")
    frequent = df.sparkSession.sparkContext.broadcast(frequent_slots(df, text))

    def mark(texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        sets = ngram_sets(texts, frequent.value, size)
        return sets, [marks(s, percent) for s in sets]

    return similar_groups(df, key, text, size, percent, mark)


def joined_documents(spark, tables_dir: str) -> DataFrame:
    """Group of every document among those that share nine tenths of their three-word runs."""
    return ngram_groups(read_table(spark, tables_dir, "documents"))
