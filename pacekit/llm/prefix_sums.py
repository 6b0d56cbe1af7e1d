"""Checksums of all word runs of a text from one scan.

CRC-32 is linear over GF(2): appending B to A gives ``crc(AB) = shift(crc(A), len(B)) ^ crc(B)``,
where ``shift`` multiplies by a power of x. So a text is scanned once, keeping the
checksum of each prefix that ends with a word, and the checksum of any run of words
follows from those of the prefixes before and after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np

#: A-Z become a-z; other ASCII characters than digits and letters become a space.
WORDS_ONLY = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
POLYNOMIAL = 0xEDB88320


def _tables(columns: np.ndarray) -> np.ndarray:
    """For each of a number's four bytes, what its 256 values contribute; ``columns`` holds the image of each bit."""
    values = np.arange(256)
    tables = np.zeros((4, 256), np.uint32)
    for bit in range(32):
        tables[bit // 8] ^= np.where(values >> bit % 8 & 1, columns[bit], 0).astype(np.uint32)
    return tables


def _apply(tables: np.ndarray, sums: np.ndarray) -> np.ndarray:
    out = tables[0][sums & 255]
    for i in range(1, 4):
        out ^= tables[i][sums >> np.uint32(8 * i) & 255]
    return out


@cache
def _shift(k: int) -> np.ndarray:
    """Tables that shift a checksum past 2**k bytes."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    if k:
        half = _shift(k - 1)
        return _tables(_apply(half, _apply(half, bits)))
    for _ in range(8):
        bits = np.where(bits & 1, bits >> 1 ^ np.uint32(POLYNOMIAL), bits >> 1).astype(np.uint32)
    return _tables(bits)


def shift(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each checksum, moved past so many further bytes."""
    sums = sums.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        far = np.flatnonzero(lengths >> k & 1)
        sums[far] = _apply(_shift(k), sums[far])
    return sums


def run_checksums(texts: list[str], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2 ... ``longest`` words: the text that each run is in, and its CRC-32, words joined by one space."""
    split = [t.encode("utf-8", "surrogatepass").translate(WORDS_ONLY).split() for t in texts]
    text_of = np.repeat(np.arange(len(texts)), [len(words) for words in split])
    total = 0
    after = np.array([total := crc32(word, crc32(b" ", total)) for words in split for word in words], np.uint32)
    lengths = np.array([len(word) + 1 for words in split for word in words], np.int64)
    before = np.concatenate([np.zeros(min(1, len(after)), np.uint32), after[:-1]])
    before = shift(before, np.ones(len(before), np.int64)) ^ np.uint32(crc32(b" "))
    ends = np.cumsum(lengths)
    for size in range(1, longest + 1):
        n = max(0, len(after) - size + 1)
        inside = np.flatnonzero(text_of[:n] == text_of[size - 1 :]) if n else np.empty(0, np.int64)
        last = inside + size - 1
        yield text_of[inside], after[last] ^ shift(before[inside], ends[last] - ends[inside] + lengths[inside] - 1)
