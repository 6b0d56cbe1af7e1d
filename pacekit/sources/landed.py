"""Landed CSV result files, held as one row per physical line.

Files land as lines ``(file_name, line_no, line)``. The smallest line number of
a file is its header. Each line first loses one leading byte-order mark (U+FEFF)
and one trailing carriage return. A file is *accepted* when its header equals
the expected 13 names exactly; then each other non-empty line is a data line,
split as CSV (comma separated, fields optionally in double quotes, a doubled
quote standing for one). A data line is *valid* when its quotes balance and it
has exactly 13 fields.

All of this runs in Spark expressions: a one-row-per-file header lookup is
attached to the lines (never a window over a whole file), and lines are
validated and split with one regular expression each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacekit.operators.lookup import attach
from pacekit.schema import CSV_HEADER, RAW_RESULT_SCHEMA, RESULT_COLUMNS

BOM = "﻿"

# One CSV field: a quoted field (doubled quotes inside) or an unquoted one.
# Possessive quantifiers keep matching linear on long fields.
CSV_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'

# A whole line of exactly 13 fields.
CSV_LINE_13 = r"\A(?:" + CSV_FIELD + r")(?:,(?:" + CSV_FIELD + r")){12}\z"

# Each field with the separator that follows it; the 13 fields of a valid line
# are the first 13 matches.
CSV_FIELD_AND_SEPARATOR = r"(" + CSV_FIELD + r")(?:,|\z)"

INT_COLUMNS = {"event_year", "event_num_finishers"}
DOUBLE_COLUMNS = {"athlete_birth_year"}

HEADER = "header"
FIELDS = "fields"


def _line_schema(*fields: T.StructField) -> T.StructType:
    return T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), *fields])


# Typed rows of valid data lines, and refused lines.
ROW_SCHEMA = _line_schema(*RAW_RESULT_SCHEMA.fields)
REFUSED_SCHEMA = _line_schema(T.StructField("reason", T.StringType()), T.StructField("line", T.StringType()))


def stripped_line(line: Column) -> Column:
    """Drop one leading U+FEFF and one trailing carriage return."""
    no_bom = F.when(line.startswith(BOM), line.substr(F.lit(2), F.length(line))).otherwise(line)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header line number and whether the header is accepted."""
    first = F.min(F.struct(F.col("line_no").alias("n"), F.col("text").alias("t")))
    return (
        lines.groupBy("file_name")
        .agg(first.alias("__h"))
        .select(
            "file_name",
            F.col("__h.n").alias("header_line_no"),
            (F.col("__h.t") == F.lit(CSV_HEADER)).alias("accepted"),
        )
    )


def stripped_lines(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", stripped_line(F.col("line")).alias("text"))


def classify_lines(lines: DataFrame, headers: DataFrame | None = None, small: bool | None = None) -> DataFrame:
    """Lines with their stripped ``text`` and a ``kind``.

    A caller that has already written the ``file_headers`` passes them, with
    whether they are ``small`` enough for a broadcast.

    kind is one of ``data`` (a valid data line of an accepted file), ``header``
    (any non-empty line of a rejected file), ``fields`` (a malformed data line
    of an accepted file), ``accepted_header`` or ``empty``.
    """
    texts = stripped_lines(lines)
    with_header = attach(texts, file_headers(texts) if headers is None else headers, ["file_name"],
                         materialized=headers is not None, small=small)
    kind = (
        F.when(F.col("text") == "", F.lit("empty"))
        .when(~F.col("accepted"), F.lit(HEADER))
        .when(F.col("line_no") == F.col("header_line_no"), F.lit("accepted_header"))
        .when(F.col("text").rlike(CSV_LINE_13), F.lit("data"))
        .otherwise(F.lit(FIELDS))
    )
    return with_header.select("file_name", "line_no", "text", kind.alias("kind"))


def _field_value(raw: Column) -> Column:
    unquoted = F.when(
        raw.startswith('"'),
        F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"'),
    ).otherwise(raw)
    return F.when(unquoted != "", unquoted)


def parsed_lines(classified: DataFrame) -> DataFrame:
    """Valid data lines split into the 13 typed columns, and refused lines whole, in one table.

    A refused line has a ``reason``, its text as ``line`` and no result; for a valid
    one it is the other way round.
    """
    valid = F.col("kind") == "data"
    fields = F.when(valid, F.regexp_extract_all(F.col("text"), F.lit(CSV_FIELD_AND_SEPARATOR), 1))
    parts = classified.where(F.col("kind").isin("data", HEADER, FIELDS)).select(
        "file_name", "line_no", fields.alias("__f"), F.when(~valid, F.col("kind")).alias("reason"),
        F.when(~valid, F.col("text")).alias("line"))
    cols = []
    for i, name in enumerate(RESULT_COLUMNS):
        value = _field_value(F.col("__f")[i])
        if name in INT_COLUMNS:
            value = value.try_cast("int")
        elif name in DOUBLE_COLUMNS:
            value = value.try_cast("double")
        cols.append(value.alias(name))
    return parts.select("file_name", "line_no", *cols, "line", "reason")


def parse_result_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of valid data lines, and the refused lines with their reason."""
    parsed = parsed_lines(classify_lines(lines))
    return (parsed.where("reason IS NULL").select(*ROW_SCHEMA.names),
            parsed.where("reason IS NOT NULL").select(*REFUSED_SCHEMA.names))


def valid_data_text(lines: DataFrame) -> DataFrame:
    """The stripped text of valid data lines (one column, ``text``)."""
    return classify_lines(lines).filter(F.col("kind") == "data").select("text")
