"""Versioned user records: latest version per user, recency numbers, histories.

A user's records are ordered newest first by created_date (NULL dates oldest)
and then by the larger record_id, which makes the order total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekit.operators.history import history
from pacekit.schema import USER_COLUMNS


def latest_per_key(df: DataFrame, keys, order: str, tiebreak: str) -> DataFrame:
    """Keep one whole row per key: the greatest ``order`` (NULL oldest), then ``tiebreak``.

    Planned as an aggregation of ``max(struct(order present, order, tiebreak, row))``,
    which combines partially on the map side: a key with millions of versions
    is reduced before the shuffle instead of being sorted in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns]
    newest = F.max(
        F.struct(
            F.col(order).isNotNull().alias("__has"),
            F.col(order).alias("__order"),
            F.col(tiebreak).alias("__tie"),
            F.struct(*rest).alias("row"),
        )
    )
    return df.groupBy(*keys).agg(newest.alias("__newest")).select("__newest.row.*")


def latest_user_records(users: DataFrame) -> DataFrame:
    return latest_per_key(users.select(*USER_COLUMNS), ["user_id"], "created_date", "record_id")


def user_recency_numbers(users: DataFrame) -> DataFrame:
    """Number each user's records 1, 2, ... from newest to oldest.

    The numbering is a running count in newest-first order, by the history
    operator, which splits users with very many versions (or the NULL user ids).
    """
    days = F.datediff(F.col("created_date"), F.lit("1970-01-01").cast("date"))
    keyed = users.select(
        "record_id",
        "user_id",
        "created_date",
        # Ascending order of __period is newest first with NULL dates last.
        F.when(days.isNull(), F.lit(2**31 - 1)).otherwise(-days).alias("__period"),
        (-F.col("record_id")).alias("__tie"),
        F.lit(1).alias("__one"),
    )
    out = history(keyed, "user_id", "__period", "__tie", counted="__one", running_count="recency")
    return out.select("record_id", "user_id", "created_date", F.col("recency").cast("int"))


def user_version_history(users: DataFrame) -> DataFrame:
    return (
        users.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("created_date").alias("first_date"),
            F.max("created_date").alias("last_date"),
            F.count_distinct("user_name").alias("names"),
            F.count_distinct("email").alias("emails"),
        )
    )


def user_profile_periods(users: DataFrame) -> DataFrame:
    """From when until when each user had which name and e-mail address.

    ``valid_to`` is the first day on which a profile no longer holds, NULL for the newest one. The
    largest record_id decides a day; records without a user or a date are left out. A user's window
    holds at most one row for each day, however many records there are.
    """
    used = users.dropna(subset=["user_id", "created_date"])
    days = used.groupBy("user_id", "created_date").agg(F.max(F.struct("record_id", "user_name", "email")).alias("r"))
    by_date = Window.partitionBy("user_id").orderBy("created_date")
    profile = F.struct("r.user_name", "r.email")
    starts = days.withColumn("before", F.lag(profile).over(by_date)).where(~profile.eqNullSafe(F.col("before")))
    return starts.select("user_id", F.col("created_date").alias("valid_from"), F.lead("created_date").over(by_date).alias("valid_to"),
                         "r.user_name", "r.email")


def user_record_repeats(users: DataFrame) -> DataFrame:
    """Groups of records equal in everything but record_id, with more than one row."""
    content = ["user_id", "user_name", "created_date", "email"]
    return (
        users.groupBy(*content)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("record_id").alias("first_record_id"))
        .filter(F.col("copies") > 1)
    )


def people_older_than(people: DataFrame, bound: int = 30) -> DataFrame:
    """People strictly older than ``bound``; NULL ages are dropped, odd ages kept."""
    return people.filter(F.col("age") > bound).select("name", "age")


_NEWEST = "ORDER BY created_date DESC NULLS LAST, record_id DESC"

# Reference SQL (DuckDB): newest record of each user.
LATEST_USER_RECORDS_SQL = f"""
SELECT record_id, user_id, user_name, created_date, email FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id {_NEWEST}) AS n FROM user_records) WHERE n = 1
"""

# Reference SQL (DuckDB): recency number of every record.
USER_RECENCY_NUMBERS_SQL = f"""
SELECT record_id, user_id, created_date,
       CAST(row_number() OVER (PARTITION BY user_id {_NEWEST}) AS INTEGER) AS recency
FROM user_records
"""

# Reference SQL (DuckDB): versions, dates, names and e-mails per user.
USER_VERSION_HISTORY_SQL = """
SELECT user_id, count(*) AS versions, min(created_date) AS first_date, max(created_date) AS last_date,
       count(DISTINCT user_name) AS names, count(DISTINCT email) AS emails
FROM user_records WHERE user_id IS NOT NULL GROUP BY user_id
"""

# Reference SQL (DuckDB): periods in which each user's profile held.
USER_PROFILE_PERIODS_SQL = """
WITH d AS (SELECT * FROM user_records WHERE user_id IS NOT NULL AND created_date IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY user_id, created_date ORDER BY record_id DESC) = 1),
c AS (SELECT *, row_number() OVER w = 1 OR user_name IS DISTINCT FROM lag(user_name) OVER w
             OR email IS DISTINCT FROM lag(email) OVER w AS starts
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY created_date))
SELECT user_id, created_date AS valid_from, lead(created_date) OVER (PARTITION BY user_id ORDER BY created_date) AS valid_to,
       user_name, email FROM c WHERE starts
"""

# Reference SQL (DuckDB): user records entered more than once.
USER_RECORD_REPEATS_SQL = """
SELECT user_id, user_name, created_date, email, count(*) AS copies, min(record_id) AS first_record_id
FROM user_records GROUP BY ALL HAVING count(*) > 1
"""

# Reference SQL (DuckDB): people older than 30.
PEOPLE_OLDER_THAN_SQL = "SELECT name, age FROM people WHERE age > 30"
