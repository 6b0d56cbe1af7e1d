"""Names and types of the race result data model.

A result row describes one athlete's finish in one event edition. An *edition* is
(event_name, event_year); a *category* is (athlete_age_category, athlete_gender).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 result columns, in the order of the results file.
RESULT_COLUMNS = [
    "event_year",
    "event_dates",
    "event_name",
    "event_distance",
    "event_num_finishers",
    "athlete_performance",
    "athlete_club",
    "athlete_country",
    "athlete_birth_year",
    "athlete_gender",
    "athlete_age_category",
    "athlete_avg_speed",
    "athlete_id",
]

# Header names of the landed CSV files, in file order, mapped to column names.
CSV_HEADER_NAMES = [
    "Year of event",
    "Event dates",
    "Event name",
    "Event distance/length",
    "Event number of finishers",
    "Athlete performance",
    "Athlete club",
    "Athlete country",
    "Athlete year of birth",
    "Athlete gender",
    "Athlete age category",
    "Athlete average speed",
    "Athlete ID",
]
CSV_HEADER = ",".join(CSV_HEADER_NAMES)
HEADER_TO_COLUMN = dict(zip(CSV_HEADER_NAMES, RESULT_COLUMNS))

# Raw types as the results arrive (speed is text, birth year a double).
RAW_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("event_year", T.IntegerType()),
        T.StructField("event_dates", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_distance", T.StringType()),
        T.StructField("event_num_finishers", T.IntegerType()),
        T.StructField("athlete_performance", T.StringType()),
        T.StructField("athlete_club", T.StringType()),
        T.StructField("athlete_country", T.StringType()),
        T.StructField("athlete_birth_year", T.DoubleType()),
        T.StructField("athlete_gender", T.StringType()),
        T.StructField("athlete_age_category", T.StringType()),
        T.StructField("athlete_avg_speed", T.StringType()),
        T.StructField("athlete_id", T.StringType()),
    ]
)

EDITION = ["event_name", "event_year"]
CATEGORY = ["athlete_age_category", "athlete_gender"]
ATHLETE = "athlete_id"
SPEED = "athlete_avg_speed"

USER_COLUMNS = ["record_id", "user_id", "user_name", "created_date", "email"]
