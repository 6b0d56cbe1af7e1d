"""Run Python code over the texts of a table in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Small enough that the arrays made for a run of texts are reused by the next one.
MAX_CHARS = 250_000


def text_columns(df: DataFrame, key: str, text: str) -> DataFrame:
    """Only the key and the text (null: empty), named ``key`` and ``text``."""
    return df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def _runs(lengths: Iterable[int]) -> Iterator[tuple[int, int]]:
    start = end = size = 0
    for length in lengths:
        if size and size + length > MAX_CHARS:
            yield start, end
            start, size = end, 0
        size += length
        end += 1
    if start < end:
        yield start, end


def text_runs(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs (start, end) of about MAX_CHARS characters; a text is never cut."""
    return _runs(map(len, texts))


def text_parts(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of an Arrow array (null: empty), turned into Python texts one run at a time."""
    texts = pc.fill_null(texts, "")
    for start, end in _runs(pc.utf8_length(texts).to_pylist()):
        yield texts.slice(start, end - start).to_pylist()


def slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str]]]:
    """Keys and texts of a batch, in runs of bounded size."""
    keys, texts = batch.column("key"), batch.column("text")
    for start, end in _runs(pc.utf8_length(texts).to_pylist()):
        yield keys.slice(start, end - start), texts.slice(start, end - start).to_pylist()


def map_texts(df: DataFrame, key: str, text: str, columns: str,
              start: Callable[[], Callable[[list[str]], list]]) -> DataFrame:
    """One output row per input row: the key and the columns computed from its text.

    ``columns`` is their schema as DDL. ``start`` runs once per task and returns
    a function from a list of texts to a list of arrays, one per column.
    """
    rows = text_columns(df, key, text)
    schema = T.StructType([T.StructField(key, rows.schema["key"].dataType), *T.StructType.fromDDL(columns).fields])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for keys, texts in slices(batch):
                arrays = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(texts)]
                yield pa.RecordBatch.from_arrays([keys, *arrays], names)

    return rows.mapInArrow(run, schema)
