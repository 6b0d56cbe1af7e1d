"""Find stretches of text that repeat a passage back to back, such as looping menus or generated loops.

A run is a stretch of words with a period: each word equals the one a period
later, and no neighbouring word continues that. Runs come from an enhanced suffix
array: the sorted suffixes of a text, each one's place among them, and the length
that neighbours have in common. Suffixes with a common start of ``depth`` words
are neighbours in the array. Where two of them, from different branches, lie
``depth`` words apart, that start stands twice in a row and the next word breaks
the repetition: a branching tandem repeat. For every such interval only the
suffixes of the smaller branch look up the places ``depth`` words before and after
them, so a text of n words takes O(n log n) lookups. Turning a repeat to the left, word by
word, as far as the period holds gives its run.

Many texts share one suffix array. Their words count as different, so no suffix
meets one of another text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pacekit.llm.shingles import SPACES, word_hashes
from pacekit.llm.texts import map_texts

MIN_WORDS = 6
MIN_REPEATS = 4
#: Lookups held at once.
BLOCK = 1_000_000


def _groups(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ascending ``keys``: the first place of each key's group, and which keys aren't alone."""
    new = np.ones(len(keys) + 1, bool)
    new[1:-1] = keys[1:] != keys[:-1]
    return np.maximum.accumulate(np.where(new[:-1], places, 0)), ~(new[:-1] & new[1:])


class SuffixArray:
    """Sorted suffixes of a sequence of non-negative numbers.

    ``levels[k][i]`` ranks the 2**k numbers from position i on; equal stretches have
    equal ranks. The last level, without equal ranks, is each suffix's place in the array.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        order = np.argsort(symbols, kind="stable")
        slots = np.arange(n)
        ranks = np.full(n + 1, -1, np.int64)
        ranks[order], repeated = _groups(symbols[order], slots)
        self.levels, width = [ranks], 1
        while repeated.any():
            order, slots = order[repeated], slots[repeated]
            keys = ranks[order] * (n + 1) + ranks[np.minimum(order + width, n)] + 1
            by_key = np.argsort(keys, kind="stable")
            order = order[by_key]
            ranks = ranks.copy()
            ranks[order], repeated = _groups(keys[by_key], slots)
            self.levels.append(ranks)
            width *= 2
        self.place = ranks
        self.suffixes = np.empty(n, np.int64)
        self.suffixes[ranks[:n]] = np.arange(n)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers from positions ``a`` and ``b`` on agree; ``a`` and ``b`` differ everywhere."""
        start, a, b = a, a.copy(), b.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            equal = (self.levels[k][a] == self.levels[k][b]).astype(np.int64) << k
            a += equal
            b += equal
        return a - start

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers right before positions ``a`` < ``b`` agree."""
        start, a, b = a, a.copy(), b.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            from_a = a - (1 << k)
            equal = (from_a >= 0) & (self.levels[k][np.maximum(from_a, 0)] == self.levels[k][b - np.minimum(1 << k, b)])
            a -= equal.astype(np.int64) << k
            b -= equal.astype(np.int64) << k
        return start - a


def _branches(depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary between neighbouring suffixes: the place its left branches start, and where its right one ends.

    ``depths[i]`` is what suffixes i - 1 and i of the array have in common. An interval with
    several branches has one boundary less than branches, so each pair of branches meets once.
    """
    left, right = np.zeros(len(depths), np.int64), np.full(len(depths), len(depths), np.int64)
    open_: list[int] = []
    shared = depths.tolist()
    for i, depth in enumerate(shared):
        while open_ and shared[open_[-1]] >= depth:
            right[open_.pop()] = i
        left[i] = open_[-1] if open_ else 0
        open_.append(i)
    return left, right


def branching_repeats(array: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every passage that stands twice in a row and is followed by another word than it starts with."""
    n = len(array.suffixes)
    depths = np.zeros(n, np.int64)
    depths[1:] = array.common(array.suffixes[:-1], array.suffixes[1:])
    left, right = _branches(depths)
    inner = np.flatnonzero(depths)
    left, right, depths = left[inner], right[inner], depths[inner]
    left_smaller = inner - left < right - inner
    first = np.where(left_smaller, left, inner)
    sizes = np.where(left_smaller, inner - left, right - inner)
    other, other_end = np.where(left_smaller, inner, left), np.where(left_smaller, right, inner)
    done = np.cumsum(sizes)
    starts, periods = [], []
    at = 0
    while at < len(inner):
        end = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + BLOCK, "right")))
        size = sizes[at:end]
        of = np.repeat(np.arange(at, end), size)
        within = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
        suffix, depth = array.suffixes[first[of] + within], depths[of]
        for start, partner in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
            place = array.place[np.clip(partner, -1, n)]
            twice = (partner >= 0) & (place >= other[of]) & (place < other_end[of])
            starts.append(start[twice])
            periods.append(depth[twice])
        at = end
    none = [np.empty(0, np.int64)]
    return np.concatenate(none + starts), np.concatenate(none + periods)


def runs(symbols: np.ndarray, min_length: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Start, length and smallest period of each run, ordered by start and period; one row per run."""
    if not len(symbols):
        return np.empty((0, 3), np.int64)
    array = SuffixArray(symbols)
    at, period = branching_repeats(array)
    start = at - array.common_before(at, at + period)
    end = at + 2 * period
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A passage said 2k times is also a longer passage said twice; the smallest period is the run's own.
    own = np.ones(len(start), bool)
    own[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    own &= end - start >= np.maximum(min_length, min_repeats * period)
    found = np.stack([start[own], (end - start)[own], period[own]], axis=1)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _analyse(texts: list[str], min_length: int, min_repeats: int) -> list:
    hashes, at = word_hashes(texts, SPACES)
    text_of = np.repeat(np.arange(len(texts)), np.diff(at))
    _, words = np.unique(hashes, return_inverse=True)
    found = runs(text_of * (len(hashes) + 1) + words, min_length, min_repeats)
    owner = text_of[found[:, 0]]
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
    drops = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(drops, found[:, 0] + found[:, 2], 1)
    np.add.at(drops, found[:, 0] + found[:, 1], -1)
    kept = np.cumsum(drops)[:-1] == 0
    collapsed = []
    for i, text in enumerate(texts):
        parts = text.encode("utf-8", "surrogatepass").split()
        if offsets[i] < offsets[i + 1]:
            parts = [parts[k] for k in np.flatnonzero(kept[at[i] : at[i + 1]]).tolist()]
        collapsed.append(b" ".join(parts).decode("utf-8", "surrogatepass"))
    columns = [found[:, 0] - at[owner], found[:, 1], found[:, 2]]
    structs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    return [np.diff(at).astype(np.int64), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs), collapsed]


def periodic_runs(df: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = MIN_WORDS,
                  min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Return ``key``, ``n_words``, ``runs`` and ``collapsed`` of every row.

    ``runs`` lists the start (a word number), length and smallest period of each stretch of at least
    ``min_length`` words that says its first ``period`` words ``min_repeats`` times or more (at least
    2; the last time may be cut short). ``collapsed`` is the text with each run reduced to its first
    period, its words joined by one space. Words lie between ASCII white space and compare exactly.
    Null and empty texts have no words, no runs and an empty ``collapsed``. Rows are judged one by
    one, whatever their key: repeated and null keys stay. An empty table gives an empty one.
    """
    if min_repeats < 2:
        raise ValueError("min_repeats must be at least 2")
    schema = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return map_texts(df, key, text, schema, lambda: lambda texts: _analyse(texts, min_length, min_repeats))
