"""Cut a numeric column's value range into equal sub-ranges.

Operators that must order many rows of one group (a hot athlete, a hot event)
split the group by sub-range of the ordering column, so each piece is ordered
in its own task. The sub-range index is non-decreasing in the value, which is
all those operators rely on: any such split gives exact results.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_sub_range(df: DataFrame, column: str, split: int, out: str) -> DataFrame:
    """Add ``out``: which of ``split`` equal ranges of ``column`` a row falls in.

    NULL values get a NULL index; NaN, which Spark orders above every number,
    gets ``split``. Non-numeric columns, or a range that is empty or not finite,
    get a single index 0. One aggregate finds the range.
    """
    numeric = isinstance(df.schema[column].dataType, (T.IntegralType, T.FractionalType, T.DecimalType))
    if split <= 1 or not numeric:
        return df.withColumn(out, F.lit(0))
    value = F.col(column).cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(math.inf))
    lo, hi = df.agg(F.min(F.when(finite, value)), F.max(F.when(finite, value))).first()
    if lo is None or hi == lo:
        return df.withColumn(out, F.when(F.col(column).isNotNull(), F.lit(0)))
    width = (hi - lo) / split
    index = F.least(F.greatest(F.floor((value - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(split - 1))
    sub = (
        F.when(F.col(column).isNull(), F.lit(None))
        .when(F.isnan(value), F.lit(split))
        .otherwise(index)
    )
    return df.withColumn(out, sub.cast("int"))
