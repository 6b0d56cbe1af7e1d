"""Count the tokens of texts without producing token ids.

A byte-pair vocabulary merges the adjacent pair with the lowest rank, again and
again, until no pair of the word is in its merge list. The symbols of a word lie
in a linked list and its mergeable pairs in a heap, so a word of n symbols takes
O(n log n) steps however long it is. Each merge removes one symbol, so the count
is the number of initial symbols minus the number of merges.
"""

from __future__ import annotations

import heapq
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.llm.texts import map_texts
from pacekit.llm.vocabulary import WordTable, tokenizer_path, word_table
from pacekit.sources.tables import read_table


def merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of merges that a word of these symbols undergoes."""
    n = len(symbols)
    symbols = list(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    done = 0
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != left or j >= n or symbols[j] != right:
            continue  # one of the two was merged meanwhile
        symbols[i], symbols[j] = left + right, ""
        after[i] = k = after[j]
        done += 1
        if k < n:
            before[k] = i
            if (rank := ranks.get(pair := (symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (rank, i, *pair))
        if (h := before[i]) >= 0 and (rank := ranks.get(pair := (symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (rank, h, *pair))
    return done


class TokenCounts(WordTable):
    """Token counts of words."""

    total = staticmethod(sum)

    def __init__(self, definition: str):
        super().__init__(definition)
        self.ranks = {tuple(pair): i for i, pair in enumerate(self.spec["model"]["merges"])}
        self.word_end = self.spec["model"]["end_of_word_suffix"]

    def word(self, symbols: str) -> int:
        return len(symbols) - merges([*symbols[:-1], symbols[-1] + self.word_end], self.ranks)

    def count(self, text: str) -> int:
        """Tokens of one text; a special string in it is one token."""
        parts = self.parts(text)
        return len(parts) // 2 + sum(map(self.plain, parts[::2]))


def count_tokens(df: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    ``vocabulary`` is the path of a byte-pair vocabulary with word ends, in the
    tokenizers library's JSON format; counts equal that library's, without added
    start or end tokens. Null and empty texts have 0 tokens. Repeated rows give
    repeated rows; an empty table gives an empty one.
    """
    definition = df.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text())

    def start():
        counts = word_table(TokenCounts, definition.value)
        return lambda texts: [[len(t.encode()) for t in texts], [counts.count(t) for t in texts]]

    return map_texts(df, key, text, "n_bytes long, n_tokens long", start)


def document_token_counts(spark, tables_dir: str, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
