"""Pack documents into training sequences of equal length and similar attention cost.

The cost of a document of n tokens is estimated as ``n + n * n / SQUARE``: the
linear layers plus attention inside the document. Each task packs its documents
in blocks of bounded size. Inside a block, documents go in descending length to
the lowest-cost sequence that still has room for them. Only where none has, the
document is cut at the roomiest one.

The sequences of a block have exactly as much room as the block has tokens: full
ones of ``capacity`` tokens, then one for each power of two in the remainder.
So no sequence needs padding.
"""

from __future__ import annotations

import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacekit.llm.texts import slices, text_columns
from pacekit.llm.vocabulary import WordTable, tokenizer_path, word_table
from pacekit.sources.tables import read_table

CAPACITY = 4096
END_OF_TEXT = 2
SQUARE = 4096
BLOCK_TOKENS = 2_000_000
PIECES_AT_ONCE = 2000


class TokenIds(WordTable):
    """Token ids of words, as little-endian unsigned 32-bit numbers."""

    total = staticmethod(b"".join)

    def __init__(self, definition: str):
        super().__init__(definition)
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(definition).model

    def word(self, symbols: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of one text; a special string in it is one id."""
        parts = self.parts(text)
        return b"".join(array("I", [self.specials[p]]).tobytes() if i % 2 else self.plain(p)
                        for i, p in enumerate(parts))


def cost(n: int) -> float:
    return n + n * n / SQUARE


def rooms(total: int, capacity: int) -> list[int]:
    """Lengths of the sequences for ``total`` tokens: full ones, then powers of two."""
    full, rest = divmod(total, capacity)
    return [capacity] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


class OpenSequences:
    """Sequences by the room they have left, as a tree that knows the cheapest one of every range of rooms."""

    NONE = (float("inf"), -1, 0)

    def __init__(self, capacity: int):
        self.first = 1 << capacity.bit_length()  # where the leaves start, one per room
        self.cheapest = [self.NONE] * (2 * self.first)
        self.by_room: dict[int, list[tuple[float, int, int]]] = defaultdict(list)

    def _update(self, room: int) -> None:
        held, best, at = self.by_room[room], self.cheapest, self.first + room
        best[at] = held[0] if held else self.NONE
        while at > 1:
            at >>= 1
            best[at] = min(best[2 * at], best[2 * at + 1])

    def add(self, cost: float, sequence: int, room: int) -> None:
        heapq.heappush(self.by_room[room], (cost, sequence, room))
        self._update(room)

    def take(self, n: int) -> tuple[float, int, int]:
        """Remove the cheapest sequence with room for ``n`` tokens, or else the roomiest: (cost, sequence, room)."""
        best, found = self.cheapest, self.NONE
        if n < self.first:
            at = self.first + n
            found = best[at]
            while at > 1:
                if at % 2 == 0:
                    found = min(found, best[at + 1])
                at >>= 1
        if found is self.NONE:
            at = 1
            while at < self.first:
                at = 2 * at + (best[2 * at + 1] is not self.NONE)
            found = best[at]
        heapq.heappop(self.by_room[found[2]])
        self._update(found[2])
        return found


def assign(lengths: list[int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Place documents: (document, start, length, sequence, offset) per piece, in sequence order."""
    size = rooms(sum(lengths), capacity)
    sequences = OpenSequences(capacity)
    for s, room in enumerate(size):
        sequences.add(0.0, s, room)
    pieces = []
    waiting = [(-n, i, 0) for i, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    while waiting:
        n, doc, start = heapq.heappop(waiting)
        n = -n
        total, s, room = sequences.take(n)
        take = min(n, room)
        pieces.append((doc, start, take, s, size[s] - room))
        if take < room:
            sequences.add(total + cost(take), s, room - take)
        if take < n:
            heapq.heappush(waiting, (take - n, doc, start + take))
    return sorted(pieces, key=lambda p: (p[3], p[4]))


def pack(df: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
         end_id: int = END_OF_TEXT) -> DataFrame:
    """Pack every row's whole text into sequences of at most ``capacity`` tokens.

    Each text is followed by the token ``end_id``; null and empty texts are that
    token alone. Returns one row per piece of a text: ``key``, ``start`` (tokens
    of the text before the piece), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (position in the sequence) and ``token_ids`` (little-endian
    unsigned 32-bit numbers). The pieces of a text cover each of its tokens once,
    and those of a sequence leave no gap. Repeated rows are packed as often as
    they occur. Sequence ids are unique over all tasks.
    """
    definition = df.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text())
    rows = text_columns(df, key, text)
    schema = T.StructType([
        T.StructField(key, rows.schema["key"].dataType),
        *T.StructType.fromDDL("start long, length long, doc_tokens long, sequence_id long, offset long, "
                              "token_ids binary").fields,
    ])
    end = array("I", [end_id]).tobytes()

    def packed(keys: list[pa.Array], ids: list[bytes], first: int) -> Iterator[pa.RecordBatch]:
        key_column = pa.concat_arrays(keys)
        pieces = assign([len(x) // 4 for x in ids], capacity)
        for i in range(0, len(pieces), PIECES_AT_ONCE):
            doc, start, length, sequence, offset = (list(x) for x in zip(*pieces[i : i + PIECES_AT_ONCE]))
            cut = [ids[d][4 * a : 4 * (a + n)] for d, a, n in zip(doc, start, length)]
            yield pa.RecordBatch.from_arrays([
                key_column.take(pa.array(doc)), pa.array(start), pa.array(length),
                pa.array([len(ids[d]) // 4 for d in doc]), pa.array([first + s for s in sequence]),
                pa.array(offset), pa.array(cut, pa.binary()),
            ], schema.fieldNames())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_table(TokenIds, definition.value)
        first = TaskContext.get().partitionId() << 40
        keys, ids, held = [], [], 0
        for batch in batches:
            for part, texts in slices(batch):
                keys.append(part)
                ids += [known.encode(t) + end for t in texts]
                held += sum(map(len, ids[-len(texts):])) // 4
                if held >= BLOCK_TOKENS:
                    yield from packed(keys, ids, first)
                    first += len(rooms(held, capacity))
                    keys, ids, held = [], [], 0
        if ids:
            yield from packed(keys, ids, first)

    return rows.mapInArrow(run, schema)


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """Every document packed into sequences, each piece with a checksum of its token ids."""
    pieces = pack(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
