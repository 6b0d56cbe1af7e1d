"""Streaming jobs over the results feed.

The feed delivers result postings in arrival order. Rows with the same
posting_id are redeliveries of one posting and equal in all columns; rows can
arrive late (received_at earlier than rows already seen). Every job drops
redeliveries with Spark's streaming deduplication, whose state holds every
posting_id seen, so redeliveries are dropped however late they come. No job uses
a watermark to discard late rows: every posting counts.

For large feeds run these jobs with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on local
disk instead of executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacekit.functions import speed_from_text
from pacekit.operators.history import history
from pacekit.operators.lookup import attach, stage
from pacekit.operators.ranking import top_k_with_ties
from pacekit.plans import sql_parts
from pacekit.schema import ATHLETE, CATEGORY, EDITION, RAW_RESULT_SCHEMA, RESULT_COLUMNS, SPEED
from pacekit.streaming import tables as stream_tables

FEED_SCHEMA = T.StructType(
    [T.StructField("posting_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
     *RAW_RESULT_SCHEMA.fields]
)
FEED_COLUMNS = ["posting_id", "received_at", *RESULT_COLUMNS]
# Rows of the leaderboard's board table (before the batch id is added).
BOARD_SCHEMA = T.StructType(
    [T.StructField("posting_id", T.LongType()), T.StructField("event_name", T.StringType()),
     T.StructField("event_year", T.IntegerType()), T.StructField(ATHLETE, T.StringType()),
     T.StructField(SPEED, T.FloatType()), T.StructField("rank_in_event", T.IntegerType())]
)
IDENTITY = ["event_name", "event_year", ATHLETE]


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def distinct_postings(feed: DataFrame) -> DataFrame:
    """Each posting once: later redeliveries of a posting_id are dropped."""
    return feed.dropDuplicates(["posting_id"])


# Upsert of the latest posting per athlete and edition --------------------------

def newest_posting(df: DataFrame) -> DataFrame:
    """Per (event_name, event_year, athlete_id): the posting received last, then largest id."""
    order = F.struct(
        F.col("received_at").alias("__r"),
        F.col("posting_id").alias("__p"),
        F.struct(*FEED_COLUMNS).alias("row"),
    )
    return df.groupBy(*IDENTITY).agg(F.max(order).alias("__newest")).select(
        *IDENTITY, *[F.col(f"__newest.row.{c}").alias(f"__v_{c}") for c in FEED_COLUMNS if c not in IDENTITY]
    )


def latest_postings_stream(feed: DataFrame) -> DataFrame:
    """Streaming upsert state: the newest posting of every identity with an athlete."""
    return newest_posting(feed.filter(F.col(ATHLETE).isNotNull()))


def latest_from_changes(changes: DataFrame) -> DataFrame:
    """Current latest posting per identity from the changes table, in feed column order."""
    out = newest_posting(
        changes.select(*IDENTITY, *[F.col(f"__v_{c}").alias(c) for c in FEED_COLUMNS if c not in IDENTITY])
    )
    return out.select(*[F.col(c) if c in IDENTITY else F.col(f"__v_{c}").alias(c) for c in FEED_COLUMNS])


# Aggregates kept current over the feed -----------------------------------------

def category_means_stream(postings: DataFrame) -> DataFrame:
    return postings.withColumn(SPEED, speed_from_text(SPEED)).groupBy(*CATEGORY).agg(
        F.count(F.lit(1)).alias("postings"), F.avg(SPEED).alias("mean_speed")
    )


def hourly_postings_stream(postings: DataFrame) -> DataFrame:
    return postings.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("postings")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "postings")


def daily_country_postings_stream(postings: DataFrame) -> DataFrame:
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))  # in UTC
    return postings.groupBy(day.alias("day"), "athlete_country").agg(F.count(F.lit(1)).alias("postings"))


def athlete_bests_stream(postings: DataFrame) -> DataFrame:
    return (
        postings.filter(F.col(ATHLETE).isNotNull())
        .withColumn(SPEED, speed_from_text(SPEED))
        .groupBy(ATHLETE)
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.max(SPEED).alias("best_speed"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def bad_postings_stream(postings: DataFrame) -> DataFrame:
    """Postings that cannot be ranked, with the first reason that applies."""
    speed = speed_from_text(SPEED)
    reason = (
        F.when(F.col(ATHLETE).isNull(), F.lit("athlete_id"))
        .when(F.col("event_year").isNull(), F.lit("event_year"))
        .when(speed.isNull(), F.lit("speed"))
    )
    return postings.select("posting_id", "received_at", reason.alias("reason"), SPEED).filter(
        F.col("reason").isNotNull()
    )


# Leaderboard ---------------------------------------------------------------

def leaderboard(latest: DataFrame, k: int = 3) -> DataFrame:
    """Top k (ties included) of every edition among the latest postings."""
    typed = latest.select("posting_id", *EDITION, ATHLETE, speed_from_text(SPEED).alias(SPEED))
    return top_k_with_ties(typed, EDITION, SPEED, k, "rank_in_event").select(
        "posting_id", "event_name", "event_year", ATHLETE, SPEED, "rank_in_event"
    )


def leaderboard_updater(changes_path: str, board_path: str, k: int = 3):
    """foreachBatch function: record the batch's upserts, then re-rank touched editions.

    Only editions that received a posting in this batch are re-ranked, from the
    current latest postings of those editions; their new top k replaces the old
    one in the board's changes table. The upserts are partitioned by event year,
    and a batch reads back only the years it touched (a handful of values).
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.withColumn(stream_tables.BATCH, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(
            "event_year"
        ).parquet(changes_path)
        # Read the written rows back, so that the stream's aggregation runs once.
        written = stream_tables.read_changes(spark, changes_path).where(F.col(stream_tables.BATCH) == batch_id)
        touched = stage(written.select(*EDITION).distinct(), "touched_editions")
        years = [r[0] for r in touched.select("event_year").distinct().collect()]
        in_years = F.col("event_year").isin([y for y in years if y is not None])
        if None in years:
            in_years = in_years | F.col("event_year").isNull()
        changes = stream_tables.read_changes(spark, changes_path).filter(in_years)
        current = latest_from_changes(
            attach(changes, touched.withColumn("__t", F.lit(True)), EDITION, null_safe=True).drop("__t")
        )
        board = leaderboard(current, k)
        # An edition's board is a set of rows; an empty marker row keeps editions whose
        # top k became empty from showing an older board.
        marker = touched.select(
            F.lit(None).cast("long").alias("posting_id"), *EDITION,
            F.lit(None).cast("string").alias(ATHLETE), F.lit(None).cast("float").alias(SPEED),
            F.lit(None).cast("int").alias("rank_in_event"),
        )
        board.unionByName(marker).withColumn(stream_tables.BATCH, F.lit(batch_id).cast("long")).write.mode(
            "append"
        ).parquet(board_path)

    return update


def newest_boards(board_changes: DataFrame) -> DataFrame:
    """The rows (markers included) of each edition's newest board, each once.

    A batch replayed after a failure appends its rows again; equal rows are
    such copies, so they are dropped.
    """
    newest = board_changes.groupBy(*EDITION).agg(F.max(stream_tables.BATCH).alias(stream_tables.BATCH))
    return attach(board_changes, newest, [*EDITION, stream_tables.BATCH], null_safe=True).distinct()


def current_leaderboard(board_changes: DataFrame) -> DataFrame:
    """The rows of each edition's newest board."""
    return newest_boards(board_changes).filter(F.col("posting_id").isNotNull()).select(
        "posting_id", "event_name", "event_year", ATHLETE, SPEED, "rank_in_event"
    )


# Reference SQL (DuckDB) for the final tables of the feed jobs --------------------
_POSTINGS = "(SELECT DISTINCT * FROM result_feed)"
_SPEED_POSTINGS = f"(SELECT * REPLACE ({sql_parts.SPEED} AS athlete_avg_speed) FROM {_POSTINGS})"
_FEED_COLS = ", ".join(FEED_COLUMNS)

# Reference SQL (DuckDB): every posting once.
FEED_INGEST_SQL = f"SELECT {_FEED_COLS} FROM {_POSTINGS}"

# Reference SQL (DuckDB): the latest posting per edition and athlete.
LATEST_FEED_RESULTS_SQL = f"""
SELECT {_FEED_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_name, event_year, athlete_id
                               ORDER BY received_at DESC, posting_id DESC) AS n
  FROM result_feed WHERE athlete_id IS NOT NULL) WHERE n = 1
"""

# Reference SQL (DuckDB): postings and mean speed per category.
STREAM_CATEGORY_MEANS_SQL = f"""
SELECT athlete_age_category, athlete_gender, count(*) AS postings, avg(athlete_avg_speed) AS mean_speed
FROM {_SPEED_POSTINGS} GROUP BY ALL
"""

# Reference SQL (DuckDB): postings per UTC clock hour of arrival.
STREAM_HOURLY_POSTINGS_SQL = f"""
SELECT timezone('UTC', h) AS window_start, timezone('UTC', h + INTERVAL 1 HOUR) AS window_end, count(*) AS postings
FROM (SELECT date_trunc('hour', timezone('UTC', received_at)) AS h FROM {_POSTINGS}) GROUP BY h
"""

# Reference SQL (DuckDB): postings per UTC arrival day and country.
STREAM_DAILY_COUNTRY_POSTINGS_SQL = f"""
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, athlete_country, count(*) AS postings
FROM {_POSTINGS} GROUP BY ALL
"""

# Reference SQL (DuckDB): postings, best speed and last arrival per athlete.
STREAM_ATHLETE_BESTS_SQL = f"""
SELECT athlete_id, count(*) AS postings, max(athlete_avg_speed) AS best_speed, max(received_at) AS last_received_at
FROM {_SPEED_POSTINGS} WHERE athlete_id IS NOT NULL GROUP BY athlete_id
"""

# Reference SQL (DuckDB): postings that cannot be ranked.
STREAM_FEED_VALIDATION_SQL = f"""
SELECT posting_id, received_at,
       CASE WHEN athlete_id IS NULL THEN 'athlete_id' WHEN event_year IS NULL THEN 'event_year'
            ELSE 'speed' END AS reason, athlete_avg_speed
FROM {_POSTINGS}
WHERE athlete_id IS NULL OR event_year IS NULL OR {sql_parts.SPEED} IS NULL
"""

# Reference SQL (DuckDB): top three of every edition among the latest postings.
STREAM_EVENT_LEADERBOARD_SQL = f"""
SELECT posting_id, event_name, event_year, athlete_id, athlete_avg_speed, rank_in_event FROM (
  SELECT posting_id, event_name, event_year, athlete_id, athlete_avg_speed, {sql_parts.EDITION_RANK} AS rank_in_event
  FROM (SELECT * REPLACE ({sql_parts.SPEED} AS athlete_avg_speed) FROM ({LATEST_FEED_RESULTS_SQL})))
WHERE rank_in_event <= 3
"""


# Corrections audit -------------------------------------------------------------

def feed_corrections(feed_table: DataFrame) -> DataFrame:
    """Which posting replaced which for the same athlete in the same edition.

    Postings count once per posting_id. Within an identity (event_name,
    event_year, athlete_id; NULL names and years match) postings are ordered by
    received_at, then posting_id; each posting with a successor gets one row.
    Every posting is paired with the one before it through the history
    operator, which splits identities with very many postings.
    """
    postings = feed_table.dropDuplicates(["posting_id"]).filter(F.col(ATHLETE).isNotNull()).select(
        *IDENTITY, "posting_id", "received_at",
        F.struct("posting_id", "received_at", SPEED).alias("__posting"),
    )
    paired = history(postings, IDENTITY, "received_at", "posting_id", value="__posting", previous="__before")
    return paired.filter(F.col("__before").isNotNull()).select(
        F.col("__before.posting_id").alias("posting_id"),
        F.col("posting_id").alias("superseded_by"),
        F.col("__before.received_at").alias("old_received_at"),
        F.col("received_at").alias("new_received_at"),
        F.col(f"__before.{SPEED}").alias("old_athlete_avg_speed"),
        F.col(f"__posting.{SPEED}").alias("new_athlete_avg_speed"),
    )


# Reference SQL (DuckDB): corrections audit of the feed.
FEED_CORRECTIONS_SQL = f"""
SELECT * FROM (
  SELECT posting_id,
         lead(posting_id) OVER w AS superseded_by,
         received_at AS old_received_at,
         lead(received_at) OVER w AS new_received_at,
         athlete_avg_speed AS old_athlete_avg_speed,
         lead(athlete_avg_speed) OVER w AS new_athlete_avg_speed
  FROM {_POSTINGS} WHERE athlete_id IS NOT NULL
  WINDOW w AS (PARTITION BY event_name, event_year, athlete_id ORDER BY received_at, posting_id))
WHERE superseded_by IS NOT NULL
"""
