"""Tell the language of texts with a small recurrent network over their bytes.

Two gated recurrent layers read a window of bytes, one in each direction. At every
position their states give a probability for each language; the mean over all
positions of a text is the text's own. The network is trained by backpropagation
through time on windows drawn from a bounded sample of labelled rows.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekit.llm.quality import fold
from pacekit.llm.texts import map_texts
from pacekit.sources.tables import read_table

UNKNOWN = "und"
STATES = 8
WINDOW = 64
BLOCK = 2048
#: Bounds on what the network is trained on: rows per language, and characters from each.
ROWS_PER_LANGUAGE, CHARS_PER_ROW = 500, 400
STEPS, BATCH, RATE = 300, 256, 0.02
LETTER = re.compile(r"[^\W\d_]")


class ByteNetwork:
    """Weights by name; ``f`` and ``b`` are the forward and the backward layer.

    A layer's gates are, in this order, keep, reset and candidate. ``in_*`` holds
    what each byte adds to them, ``own_*`` what the state before adds.
    """

    def __init__(self, languages: list[str], seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"bias": np.zeros(len(languages), np.float32)}
        for side in "fb":
            self.weights[f"in_{side}"] = draw.normal(0, 0.3, (256, 3 * STATES)).astype(np.float32)
            self.weights[f"own_{side}"] = draw.normal(0, 0.3, (STATES, 3 * STATES)).astype(np.float32)
            self.weights[f"out_{side}"] = draw.normal(0, 0.3, (STATES, len(languages))).astype(np.float32)

    def states(self, windows: np.ndarray, side: str, keep: list | None = None,
               filled: np.ndarray | None = None) -> np.ndarray:
        """States after each position of ``windows`` (position, window); ``keep`` gathers the gates for training.

        Where only the first ``filled`` positions of a window are text, states after the others are zero.
        """
        of_byte, own = self.weights[f"in_{side}"], self.weights[f"own_{side}"]
        n, h = STATES, np.zeros((windows.shape[1], STATES), np.float32)
        out = np.empty((*windows.shape, n), np.float32)
        for t in range(len(windows)) if side == "f" else range(len(windows) - 1, -1, -1):
            given, past = of_byte[windows[t]], h @ own
            gates = given[:, : 2 * n] + past[:, : 2 * n]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            new = np.tanh(given[:, 2 * n :] + gates[:, n:] * past[:, 2 * n :])
            if keep is not None:
                keep.append((t, h, gates, new, past[:, 2 * n :]))
            h = new + gates[:, :n] * (h - new)
            if filled is not None:
                h *= (t < filled)[:, None]
            out[t] = h
        return out

    def probabilities(self, windows: np.ndarray, filled: np.ndarray | None = None) -> np.ndarray:
        """Probability of each language at each position of ``windows``, of which the first ``filled`` are text."""
        return self._likely(self.states(windows, "f"), self.states(windows, "b", filled=filled))

    def _likely(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        scores = forward @ self.weights["out_f"] + backward @ self.weights["out_b"] + self.weights["bias"]
        np.exp(scores - scores.max(-1, keepdims=True), out=scores)
        return scores / scores.sum(-1, keepdims=True)

    def slopes(self, windows: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy over all positions, by backpropagation through time."""
        kept = {"f": [], "b": []}
        states = {side: self.states(windows, side, kept[side]) for side in "fb"}
        error = self._likely(states["f"], states["b"])
        error[:, np.arange(len(truth)), truth] -= 1
        error /= windows.size
        result = {"bias": error.sum((0, 1))}
        n = STATES
        for side in "fb":
            own, out = self.weights[f"own_{side}"], self.weights[f"out_{side}"]
            result[f"out_{side}"] = np.einsum("tbs,tbl->sl", states[side], error)
            from_out = error @ out.T
            of_byte, of_own = np.zeros((256, 3 * n), np.float32), np.zeros_like(own)
            later = np.zeros_like(from_out[0])
            for t, h, gates, new, past in reversed(kept[side]):
                d = from_out[t] + later
                keep, reset = gates[:, :n], gates[:, n:]
                d_new = d * (1 - keep) * (1 - new**2)
                d_gates = np.concatenate([d * (h - new) * keep * (1 - keep), d_new * past * reset * (1 - reset), d_new], 1)
                np.add.at(of_byte, windows[t], d_gates)
                d_gates[:, 2 * n :] *= reset
                of_own += h.T @ d_gates
                later = d * keep + d_gates @ own.T
            result[f"in_{side}"], result[f"own_{side}"] = of_byte, of_own
        return result

    def pooled(self, texts: list[str]) -> np.ndarray:
        """Mean probability of each language over all bytes of each text; texts must not be empty."""
        data = [t.encode("utf-8", "surrogatepass") for t in texts]
        sizes = np.array([len(d) for d in data])
        counts = -(-sizes // WINDOW)
        padded = b"".join(d.ljust(c * WINDOW, b"\0") for d, c in zip(data, counts.tolist()))
        windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)
        filled = np.full(len(windows), WINDOW)
        ends = np.cumsum(counts)
        filled[ends - 1] = sizes - (counts - 1) * WINDOW
        sums = np.empty((len(windows), len(self.languages)))
        for i in range(0, len(windows), BLOCK):
            likely = self.probabilities(np.ascontiguousarray(windows[i : i + BLOCK].T), filled[i : i + BLOCK])
            likely *= (np.arange(WINDOW)[:, None] < filled[i : i + BLOCK])[:, :, None]
            sums[i : i + BLOCK] = likely.sum(0)
        return np.add.reduceat(sums, ends - counts) / sizes[:, None]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text; unknown, with 0, where there is no letter."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if LETTER.search(t)] if self.languages else []
        if known:
            likely = self.pooled([texts[i] for i in known])
            scores[known] = likely.max(1).clip(0, 1)
            for i, best in zip(known, likely.argmax(1).tolist()):
                names[i] = self.languages[best]
        return names, scores


def train(texts: list[str], languages: list[str], steps: int = STEPS) -> ByteNetwork:
    """Train a network on windows of the texts, each language drawn equally often."""
    network = ByteNetwork(sorted(set(languages)))
    if not texts:
        return network
    draw = np.random.default_rng(11)
    pools = []
    for name in network.languages:
        data = b" ".join(t.encode("utf-8", "surrogatepass") for t, x in zip(texts, languages) if x == name)
        pools.append(np.frombuffer(data.ljust(WINDOW + 1), np.uint8))
    first = {k: np.zeros_like(w) for k, w in network.weights.items()}
    second = {k: np.zeros_like(w) for k, w in network.weights.items()}
    for step in range(1, steps + 1):
        truth = draw.integers(0, len(pools), BATCH)
        starts = [draw.integers(0, len(pools[k]) - WINDOW) for k in truth]
        windows = np.stack([pools[k][s : s + WINDOW] for k, s in zip(truth, starts)], 1)
        for k, slope in network.slopes(windows, truth).items():
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            network.weights[k] -= (RATE * (1 - step / (steps + 1)) * (first[k] / (1 - 0.9**step))
                                   / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


def fit_language(df: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> ByteNetwork:
    """Train on at most ROWS_PER_LANGUAGE rows of each language, CHARS_PER_ROW characters from within each.

    Rows without text or language are not used. If none is left, the network answers ``und`` to every text.
    """
    order = F.xxhash64(F.col(key), F.lit(1))
    start = F.pmod(order, F.greatest(F.length(text) - CHARS_PER_ROW, F.lit(1))).cast("int") + 1
    rows = df.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(
        F.col(lang).alias("lang"), order.alias("order"), F.substring(F.col(text), start, F.lit(CHARS_PER_ROW)).alias("part"))
    first = Window.partitionBy("lang").orderBy("order", "part")  # every task passes on no more rows than are kept
    found = rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= ROWS_PER_LANGUAGE).collect()
    found.sort(key=lambda r: (r["lang"], r["n"]))
    return train([r["part"] for r in found], [r["lang"] for r in found])


def predict_language(df: DataFrame, network: ByteNetwork, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key``, ``lang_pred`` and ``score`` (0 to 1) for every row's whole text.

    Texts without a letter, null and empty ones among them, get ``und`` and 0.
    Repeated rows give repeated rows.
    """
    def start():
        def guess(texts: list[str]) -> list:
            names, scores = network.predict(texts)
            return [pa.array(names, pa.string()), scores]

        return guess

    return map_texts(df, key, text, "lang_pred string, score double", start)


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    predicted = predict_language(documents, fit_language(documents.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
