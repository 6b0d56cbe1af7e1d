"""Sets of word shingles as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: A-Z become a-z, and tab to carriage return become a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
#: Only tab to carriage return become a space.
SPACES = bytes(32 if 9 <= b <= 13 else b for b in range(256))
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_random = np.random.default_rng(20240501)
BYTE = _random.integers(1, 2**64, 256, dtype=np.uint64)
PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray, first: int = 0xFF51AFD7ED558CCD, second: int = 0xC4CEB9FE1A85EC53) -> np.ndarray:
    """Spread every input bit over all 64 output bits; a permutation of the 64-bit numbers."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(first)
    x ^= x >> np.uint64(33)
    x *= np.uint64(second)
    return x ^ (x >> np.uint64(33))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse to the powers 0 to n, modulo 2**64."""
    if not _powers or len(_powers["up"]) <= n:
        size = max(n + 1, 1 << 20)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            out = np.full(size, base, np.uint64)
            out[0] = 1
            _powers[name] = np.multiply.accumulate(out)
    return _powers["up"], _powers["down"]


def word_hashes(texts: list[str], fold: bytes = FOLD) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start among them (one more: the end).

    ``fold`` maps every byte to the one it counts as; words are what lies between spaces.
    """
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([b"", *parts, b""]).translate(fold), np.uint8)
    letter = data != 32
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(len(data))
    sums = np.cumsum(BYTE[data] * up[: len(data)])
    words = mix((sums[ends - 1] - sums[starts - 1]) * down[starts])
    text_starts = np.cumsum([1, *(len(p) + 1 for p in parts)])
    return words, np.searchsorted(starts, text_starts)


def shingle_sets(texts: list[str], size: int = 5,
                 weigh: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> list[np.ndarray]:
    """Distinct hashes, in ascending order, of each text's runs of ``size`` words.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none. Words are runs of other characters than ASCII white
    space, with A-Z lower-cased. ``weigh`` may turn the hashes of all runs, given
    those of all words, into others.
    """
    words, at = word_hashes(texts)
    n = max(0, len(words) - size + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(size):
        runs += words[i : i + n] * PLACE[i]
    runs = mix(runs)
    if weigh:
        runs = weigh(words, runs)
    sets = []
    for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end - start >= size:
            sets.append(np.unique(runs[start : end - size + 1]))
        elif end > start:
            few = (words[start:end] * PLACE[size : size + end - start]).sum(dtype=np.uint64)
            sets.append(mix(np.array([few], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
