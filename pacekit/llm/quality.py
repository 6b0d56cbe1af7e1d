"""Score the quality of documents with a conditional random field over their lines.

Every line is good or bad. The model sees the make-up of a line and of its two
neighbours, and how often neighbouring lines share a label. Training gives all lines of
a labelled document the document's label. Forward and backward passes then give each
line its probability of being good; their mean, weighted by line length, is turned
into the probability that the document is good.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekit.llm.shingles import word_hashes
from pacekit.llm.texts import map_texts, text_parts
from pacekit.sources.tables import read_table

#: The bound on the labelled documents that a model is fitted to; those with the smallest hash of their key are used.
TRAINING_DOCUMENTS = 4000
#: The bound on the lines that a model sees of each of them: neighbouring ones, from a place that the text's checksum names.
TRAINING_LINES = 200
GOOD = 0.7
STEPS, RATE, SHRINK = 300, 0.05, 1e-4


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, 7, np.uint8)  # other symbols and control characters
    for kind, chars in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t\r", b".,;:'\"()-?", b"!", range(128, 256))):
        kinds[list(chars)] = kind
    return kinds


KINDS = _byte_kinds()
N_KINDS = 8


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths in bytes, and the number of lines of each text."""
    split = [t.split("\n") for t in texts]
    lines = [line for part in split for line in part]
    data = np.frombuffer("\n".join([*lines, ""]).encode("utf-8", "surrogatepass"), np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    length = (ends - starts).astype(np.float64)
    line_of = np.repeat(np.arange(len(lines)), ends - starts + 1)
    counts = np.bincount(line_of * N_KINDS + KINDS[data], minlength=len(lines) * N_KINDS).reshape(-1, N_KINDS).astype(float)
    counts[:, 7] -= 1  # the line break
    words, at = word_hashes(lines)
    n_words = np.diff(at).astype(float)
    same = np.concatenate([[0], np.cumsum(words[1:] == words[:-1])]) if len(words) else np.zeros(1)
    inner = n_words > 1
    repeats = np.zeros(len(lines))
    repeats[inner] = (same[at[1:][inner] - 1] - same[at[:-1][inner]]) / (n_words[inner] - 1)
    own = np.column_stack([counts / np.maximum(length, 1)[:, None], np.log1p(length), repeats,
                           np.minimum(length / np.maximum(n_words, 1), 50) / 10])
    sizes = np.array([len(part) for part in split])
    first = np.zeros(len(lines), bool)
    first[np.cumsum(sizes) - sizes] = True
    last = np.roll(first, -1)
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first], after[last] = 0, 0
    return np.column_stack([own, before, after, first, last]).astype(np.float32), length, sizes


def passed(scores: np.ndarray, links: np.ndarray, starts: np.ndarray, sizes: np.ndarray, back: bool) -> np.ndarray:
    """Log-odds that each line gets from the lines before it (or, with ``back``, after it).

    ``starts`` and ``sizes`` place the chains in ``scores``, longest chain first.
    """
    out = np.zeros_like(scores)
    m = links.T if back else links
    step = np.searchsorted(-sizes, -np.arange(1, sizes[0]), side="left")  # chains longer than 1, 2, ...
    for t, n in enumerate(step.tolist(), 1):
        at = (starts[:n] + sizes[:n] - 1 - t) if back else (starts[:n] + t)
        odds = out[near := at + (1 if back else -1)] + scores[near]
        out[at] = np.logaddexp(odds + m[1, 1], m[0, 1]) - np.logaddexp(odds + m[1, 0], m[0, 0])
    return out


def logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


@dataclass
class LineModel:
    """Weights of a two-label chain, and the two numbers that turn a mean into a document's probability."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    links: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def marginals(self, features: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per line: log-odds of its own, from before, from after."""
        scores = ((features - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1]
        order = np.argsort(-sizes, kind="stable")
        starts = (np.cumsum(sizes) - sizes)[order]
        return scores, *(passed(scores, self.links, starts, sizes[order], back) for back in (False, True))

    def means(self, features: np.ndarray, length: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log-odds of each document's mean line probability."""
        good = logistic(sum(self.marginals(features, sizes)))
        at = np.cumsum(sizes) - sizes
        mean = np.add.reduceat(good * (length + 1), at) / np.add.reduceat(length + 1, at)
        mean = np.clip(mean, 1e-6, 1 - 1e-6)
        return np.log(mean / (1 - mean))

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is good."""
        return logistic(self.slope * self.means(*line_features(texts)) + self.shift) if texts else np.zeros(0)


def fit(features: np.ndarray, length: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> LineModel:
    """Fit the chain by gradient steps on its log-likelihood, then the document's probability."""
    model = LineModel(features.mean(0), features.std(0) + 1e-3, np.zeros(features.shape[1] + 1), np.zeros((2, 2)))
    x = np.column_stack([(features - model.mean) / model.scale, np.ones(len(features))])
    y = np.repeat(labels, sizes).astype(float)
    inner = np.ones(len(y), bool)
    inner[np.cumsum(sizes) - 1] = False
    left = np.flatnonzero(inner)
    true_links = np.array([[(1 - y[left]).sum(), 0], [0, y[left].sum()]])
    first, second = np.zeros(len(model.weights) + 4), np.zeros(len(model.weights) + 4)
    for step in range(1, STEPS + 1):
        own, before, after = model.marginals(features, sizes)
        p = logistic(own + before + after)
        a, b = (own + before)[left], (own + after)[left + 1]
        pairs = np.stack([np.zeros_like(a), b, a, a + b], 1) + model.links.reshape(-1)
        pairs = np.exp(pairs - pairs.max(1, keepdims=True))
        pairs = (pairs / pairs.sum(1, keepdims=True)).sum(0).reshape(2, 2)
        slope = np.concatenate([x.T @ (y - p), (true_links - pairs).reshape(-1)]) / len(y)
        slope -= SHRINK * np.concatenate([model.weights, model.links.reshape(-1)])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        model.weights = model.weights + move[:-4]
        model.links = model.links + move[-4:].reshape(2, 2)
    z = np.column_stack([model.means(features, length, sizes), np.ones(len(sizes))])
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = logistic(z @ line)
        line += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 0.01 * np.eye(2), z.T @ (labels - p) - 0.01 * line)
    model.slope, model.shift = line.tolist()
    return model


def fold(key: Column, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by its key."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def some_lines(text: str, most: int = TRAINING_LINES) -> str:
    """``most`` neighbouring lines of a text, or all if it has no more."""
    lines = text.split("\n")
    start = zlib.crc32(text.encode("utf-8", "surrogatepass")) % max(1, len(lines) - most + 1)
    return "\n".join(lines[start : start + most])


def fit_quality(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                most: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit a model to at most ``most`` rows of ``df`` that ``labels`` marks 0 or 1.

    Rows without a label are not used. Only statistics of at most ``TRAINING_LINES`` lines of each reach the
    driver. Where no row has a label, nothing is known to be bad: the model scores every text close to 1.
    """
    chosen = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64(key), key).limit(most)
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        F.broadcast(chosen.withColumnRenamed(key, "key")), "key").select(F.struct("key", "label").alias("key"), "text")

    def start():
        def lines(texts: list[str]) -> list:
            features, length, sizes = line_features([some_lines(t) for t in texts])
            ends = np.cumsum(np.concatenate([[0], sizes]))
            return [pa.ListArray.from_arrays(pa.array(ends * n, pa.int32()), pa.array(values.reshape(-1).astype(np.float32)))
                    for n, values in ((features.shape[1], features), (1, length))]

        return lines

    found = map_texts(rows, "key", "text", "features array<float>, length array<float>", start).toPandas()
    found = found.iloc[sorted(range(len(found)), key=lambda i: found["key"].iloc[i]["key"])]
    if found.empty:
        width = line_features([""])[0].shape[1]
        return LineModel(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros((2, 2)), slope=0.0, shift=10.0)
    length = [np.array(x) for x in found["length"]]
    features = np.concatenate([np.array(x, np.float32) for x in found["features"]])
    sizes = np.array([len(x) for x in length])
    return fit(features.reshape(int(sizes.sum()), -1), np.concatenate(length).astype(float), sizes,
               np.array([k["label"] for k in found["key"]], float))


def score_quality(df: DataFrame, model: LineModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key`` and ``score``, the probability (0 to 1) that the row's whole text is good.

    Null and empty texts are one empty line. Repeated rows give repeated rows.
    """
    return map_texts(df, key, text, "score double", lambda: lambda texts: [model.scores(texts)])


def good_documents(df: DataFrame, model: LineModel, text: str = "text", least: float = GOOD) -> DataFrame:
    """The rows of ``df`` whose text scores at least ``least``."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(part) for part in text_parts(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return df.where(score(F.col(text)) >= least)


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out from learning."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    scored = score_quality(documents, fit_quality(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
