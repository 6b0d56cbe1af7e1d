"""Fingerprints of documents as multisets of paragraphs.

Each paragraph (line) is hashed to a vector, and a document's fingerprint is the
sum of its paragraphs' vectors, each number modulo a power of two. So the order of
paragraphs doesn't matter, and a paragraph is added or removed by adding or
subtracting its vector, without the rest of the text.

A vector has two parts. Four 64-bit numbers depend on the whole paragraph and tell
different multisets apart. 128 32-bit numbers count the paragraph's runs of three
words, each with a random place and sign; texts that share paragraphs or parts
of them have similar counts. A paragraph of one or two words is one run. In scripts
written without blanks between words, such as Chinese, Japanese and Thai, every
character counts as a word. Where all counts fit into 16 bits, they are written in 16.
"""

from __future__ import annotations

import re
from base64 import b64decode, b64encode
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacekit.llm.shingles import PLACE, mix, word_hashes
from pacekit.llm.texts import text_runs

RUN = 3
PLACES = 128
#: Thai to Burmese, Khmer, and the Chinese, Japanese and Yi characters.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u2e80-\ua4cf\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
ColumnOrName = Column | str


def vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Both parts of the texts' fingerprints: (text, 4) modulo 2**64 and (text, 128) modulo 2**32."""
    split = [t.split("\n") for t in texts]
    lines = [line for part in split for line in part]
    starts = np.cumsum([0, *map(len, split[:-1])])
    hashes = b"".join(blake2b(line.encode("utf-8", "surrogatepass"), digest_size=32).digest() for line in lines)
    whole = np.add.reduceat(np.frombuffer(hashes, "<u8").reshape(-1, 4), starts, dtype=np.uint64)
    words, at = word_hashes([x if x.isascii() else UNSPACED.sub(r" \g<0> ", x) for x in lines])
    n = max(0, len(words) - RUN + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(RUN):
        runs += words[i : i + n] * PLACE[i]
    runs = mix(runs)
    sizes = np.diff(at)
    inside = np.arange(n) + RUN <= np.repeat(at[1:], sizes)[:n]
    text_of_line = np.repeat(np.arange(len(texts)), [len(p) for p in split])
    short = np.flatnonzero((sizes > 0) & (sizes < RUN))
    few = np.zeros(len(short), np.uint64)
    for i in range(RUN - 1):
        has = sizes[short] > i
        few[has] += words[at[short[has]] + i] * PLACE[RUN + i]
    text_of = np.concatenate([np.repeat(text_of_line, sizes)[:n][inside], text_of_line[short]])
    runs = np.concatenate([runs[inside], mix(few)])
    sign = 1.0 - 2.0 * (runs >> np.uint64(63)).astype(float)
    place = (runs & np.uint64(PLACES - 1)).astype(np.int64)
    counts = np.bincount(text_of * PLACES + place, sign, len(texts) * PLACES)
    return whole, counts.reshape(-1, PLACES).astype(np.int64).astype("<i4")


def written(whole: np.ndarray, counts: np.ndarray) -> str:
    short = counts.astype("<i2")
    return b64encode(whole.astype("<u8").tobytes() + (short if (short == counts).all() else counts).tobytes()).decode()


def read(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    data = b64decode(fingerprint)
    counts = np.frombuffer(data[32:], "<i2" if len(data) == 32 + 2 * PLACES else "<i4")
    return np.frombuffer(data[:32], "<u8"), counts.astype("<i4")


def fingerprints(texts: list[str]) -> list[str]:
    return [written(*parts) for parts in zip(*vectors(texts))] if texts else []


def changed(fingerprint: str, added: str | None = None, removed: str | None = None) -> str:
    """Fingerprint after paragraphs were added or removed, given only these (one or several lines)."""
    whole, counts = read(fingerprint)
    for text, sign in ((added, 1), (removed, -1)):
        if text is not None:
            more, extra = vectors([text])
            whole = whole + more[0] if sign > 0 else whole - more[0]
            counts = counts + extra[0] if sign > 0 else counts - extra[0]
    return written(whole, counts)


def alike(one: str, other: str) -> float:
    """Likeness of two fingerprints: 1 if equal, else about the share of word runs in common."""
    if one == other:
        return 1.0
    a, b = (read(x)[1].astype(float) for x in (one, other))
    size = a @ a + b @ b
    return float(np.clip(2 * (a @ b) / size, 0, 1)) if size else 0.0


def fingerprint(text: ColumnOrName) -> Column:
    """Fingerprint of a text column; null counts as empty."""

    @F.pandas_udf(T.StringType())
    def of(column: pd.Series) -> pd.Series:
        texts = column.fillna("").tolist()
        return pd.Series([x for a, b in text_runs(texts) for x in fingerprints(texts[a:b])], dtype=object)

    return of(text)


def likeness(one: ColumnOrName, other: ColumnOrName) -> Column:
    """Likeness (0 to 1) of two fingerprint columns; null where either is null."""

    @F.pandas_udf(T.DoubleType())
    def of(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else alike(x, y) for x, y in zip(a, b)], dtype=float)

    return of(one, other)
