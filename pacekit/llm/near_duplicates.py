"""Group documents whose word shingles nearly agree.

Signatures are circulant MinHash: one permutation spreads a text's shingles over
the 32-bit numbers, and a second one, shifted circularly by 0, 1, 2 ..., gives
every coordinate of the signature as the smallest value it sees. Texts that
agree in all coordinates of a band meet in that band's bucket;
`linking` confirms the pairs that meet and forms the groups.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.llm.linking import similar_groups
from pacekit.llm.shingles import mix, shingle_sets
from pacekit.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# A pair at 75 percent meets in no band with probability (1 - 0.75**5)**40, about 0.00002.
BANDS, BAND_SIZE = 40, 5
BLOCK = 30_000


def permute(x: np.ndarray, out: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers, into ``out``."""
    held = np.right_shift(x, 16, dtype=np.uint32)
    np.bitwise_xor(x, held, out=out)
    for factor, shift in ((0x85EBCA6B, 13), (0xC2B2AE35, 16)):
        np.multiply(out, np.uint32(factor), out=out)
        np.right_shift(out, np.uint32(shift), out=held)
        np.bitwise_xor(out, held, out=out)
    return out


def signatures(sets: list[np.ndarray], size: int = BANDS * BAND_SIZE) -> np.ndarray:
    """One row of ``size`` minima per non-empty set."""
    result = np.empty((len(sets), size), np.uint32)
    first = 0
    while first < len(sets):
        last, held = first, 0
        while last < len(sets) and (last == first or held + len(sets[last]) <= BLOCK):
            held += len(sets[last])
            last += 1
        spread = (mix(np.concatenate(sets[first:last]), 0xD6E8FEB86659FD93, 0xA5A3564E27F8862B) >> np.uint64(32))
        spread = spread.astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[first : last - 1])])
        shifted, values = np.empty_like(spread), np.empty_like(spread)
        for k in range(size):
            np.add(spread, np.uint32(k), out=shifted)
            result[first:last, k] = np.minimum.reduceat(permute(shifted, values), starts)
        first = last
    return result


def band_keys(minima: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature; the same coordinates in another band give another key."""
    keys = np.zeros((len(minima), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_SIZE):
        keys = mix(keys ^ minima[:, i::BAND_SIZE][:, :BANDS].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return keys.view(np.int64)


def _mark(texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    sets = shingle_sets(texts, SHINGLE_WORDS)
    full = [s for s in sets if len(s)]
    keys = iter(band_keys(signatures(full)).view(np.uint64)) if full else iter(())
    return sets, [next(keys) if len(s) else np.empty(0, np.uint64) for s in sets]


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``component_id`` of every row.

    Two texts are linked when the sets of their runs of five words share at
    least 75 percent of their union. ``component_id`` is the smallest key that
    links lead to, the row's own included. Texts without words, null ones
    among them, are linked with nothing. Rows with a null key are in no group and
    get a null ``component_id``; rows that share a key are one document.
    """
    return similar_groups(df, key, text, SHINGLE_WORDS, MIN_PERCENT, _mark)


def document_groups(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether the document stays for its group."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
