"""Reading result CSV files from storage with Spark's CSV reader.

Two ways in:

* ``read_csv_typed`` binds the 13 expected header names to declared types. With
  ``enforceSchema`` off, Spark compares every file's header with the declared
  names and fails on a file whose columns differ (for instance an extra leading
  ``summary`` column), instead of silently shifting values into the wrong
  columns. No extra pass over the data is needed.
* ``read_csv_inferred`` lets the reader guess types from the data, which costs a
  full extra pass and yields whatever types the text suggests; use it to explore.

Both rename the header names to the snake_case result columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pacekit.schema import CSV_HEADER_NAMES, HEADER_TO_COLUMN, RAW_RESULT_SCHEMA

# The declared file schema: header names with the raw result types.
CSV_FILE_SCHEMA = T.StructType(
    [T.StructField(name, field.dataType) for name, field in zip(CSV_HEADER_NAMES, RAW_RESULT_SCHEMA.fields)]
)

_CSV_OPTIONS = {
    "header": True,
    "quote": "\"",
    "escape": "\"",
    # Surrounding spaces are data (a padded speed is a quality finding), not layout.
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def rename_columns(df: DataFrame, mapping: dict[str, str] = HEADER_TO_COLUMN) -> DataFrame:
    """Rename header names to result column names; names not present are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType = CSV_FILE_SCHEMA) -> DataFrame:
    """Read CSV files whose headers must equal the declared names.

    Text that does not parse as its declared type becomes NULL, and so does an
    empty field, as in the ingest of landed lines.
    """
    df = spark.read.options(**_CSV_OPTIONS).csv(path, schema=schema, enforceSchema=False, mode="PERMISSIVE")
    return rename_columns(df)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files letting Spark infer each column's type from the data."""
    return rename_columns(spark.read.options(**_CSV_OPTIONS).csv(path, inferSchema=True))


def write_csv(df: DataFrame, path: str) -> None:
    """Write result rows as CSV files with the expected header names."""
    renamed = df.withColumnsRenamed({v: k for k, v in HEADER_TO_COLUMN.items()})
    renamed.write.options(**_CSV_OPTIONS).mode("errorifexists").csv(path)
