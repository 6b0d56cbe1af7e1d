"""CSV files on storage: typed round trip, header checks and inferred types."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pacekit.schema import RESULT_COLUMNS
from pacekit.sources.csv_files import read_csv_inferred, read_csv_typed, write_csv
from tests.conftest import data_root


def _results(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.001", "race_results.parquet")).select(*RESULT_COLUMNS)


def test_typed_round_trip(spark, scratch_dir):
    original = _results(spark)
    path = os.path.join(scratch_dir, "results_csv")
    write_csv(original, path)
    back = read_csv_typed(spark, path)
    assert back.columns == RESULT_COLUMNS
    # An empty field reads back as NULL.
    expected = original.select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in original.dtypes]
    )
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_mismatched_header_raises(spark, scratch_dir):
    path = os.path.join(scratch_dir, "with_summary")
    shifted = _results(spark).select(F.lit("x").alias("summary"), *RESULT_COLUMNS)
    write_csv(shifted, path)
    with pytest.raises(Exception, match="(?i)header|schema|CSV"):
        read_csv_typed(spark, path).collect()


def test_inferred_types(spark, scratch_dir):
    path = os.path.join(scratch_dir, "inferred")
    write_csv(_results(spark), path)
    inferred = read_csv_inferred(spark, path)
    types = dict(inferred.dtypes)
    assert inferred.columns == RESULT_COLUMNS
    assert types["event_year"] == "int" and types["athlete_birth_year"] == "double"
    assert types["athlete_avg_speed"] == "string"
    assert inferred.count() == _results(spark).count()
