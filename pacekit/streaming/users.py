"""Keep a current-users table up to date from a stream of user record batches.

A record replaces the stored one for its user_id iff it is newer: a later
created_date (a NULL date is older than any date), or the same date and a
larger record_id. The rule is a maximum, so the table does not depend on batch
sizes or arrival order, and replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacekit.schema import USER_COLUMNS

USER_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("created_date", T.DateType()),
        T.StructField("email", T.StringType()),
    ]
)


def read_user_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(USER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _newest(df: DataFrame) -> DataFrame:
    order = F.struct(
        F.col("created_date").isNotNull().alias("__has"),
        F.col("created_date").alias("__d"),
        F.col("record_id").alias("__r"),
        F.struct(*[F.col(c).alias(f"__v_{c}") for c in USER_COLUMNS if c != "user_id"]).alias("row"),
    )
    return df.groupBy("user_id").agg(F.max(order).alias("__n")).select("user_id", "__n.row.*")


def current_users_stream(records: DataFrame) -> DataFrame:
    """Streaming state: the newest record of every non-NULL user_id."""
    return _newest(records.filter(F.col("user_id").isNotNull()))


def current_users(changes: DataFrame) -> DataFrame:
    """The current-users table from its changes table."""
    plain = changes.select("user_id", *[F.col(f"__v_{c}").alias(c) for c in USER_COLUMNS if c != "user_id"])
    out = _newest(plain)
    return out.select(*[F.col(c) if c == "user_id" else F.col(f"__v_{c}").alias(c) for c in USER_COLUMNS])


# Reference SQL (DuckDB): the final current-users table.
UPSERT_CURRENT_USERS_SQL = """
SELECT record_id, user_id, user_name, created_date, email FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_date DESC NULLS LAST, record_id DESC) AS n
  FROM user_records WHERE user_id IS NOT NULL) WHERE n = 1
"""
