"""Jobs over landed CSV result files: ingest, quarantine, ranking and inferred reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacekit.plans import sql_parts
from pacekit.plans.results import ranked_results
from pacekit.schema import CSV_HEADER, RESULT_COLUMNS
from pacekit.sources.landed import valid_data_text
from pacekit.sources.loader import LoadedTables, load_result_files, read_loaded_rows, read_refused_lines


def load_and_read(lines: DataFrame, tables: LoadedTables) -> tuple[DataFrame, DataFrame]:
    """Load new files into the tables, then return all committed rows and refused lines."""
    load_result_files(lines, tables)
    spark = lines.sparkSession
    return read_loaded_rows(spark, tables), read_refused_lines(spark, tables)


def rank_loaded_rows(rows: DataFrame) -> DataFrame:
    """The ranking job over loaded file rows, keyed by (file_name, line_no)."""
    return ranked_results(rows, id_columns=("file_name", "line_no"))


def read_inferred(spark: SparkSession, lines: DataFrame, staging: str) -> DataFrame:
    """Parse the valid data lines with Spark's CSV reader, letting it infer column types.

    The valid lines are first written as a text table at ``staging`` (a new
    folder in shared storage), and the CSV reader infers types from those files
    in its own pass, so no line goes through Python. Inference guesses types from
    whatever text it finds (a single 'n/a' keeps a speed column as text); the
    typed ingest is the production path, this one serves exploration.
    """
    valid_data_text(lines).write.mode("errorifexists").text(staging)
    parsed = spark.read.csv(staging, header=False, inferSchema=True, quote='"', escape='"')
    return parsed.toDF(*RESULT_COLUMNS)


_FIELD = r"""("(?:[^"]|"")*"|[^,"]*)"""
_FIELD_NC = r"""(?:"(?:[^"]|"")*"|[^,"]*)"""
_LINE13 = "^" + _FIELD_NC + "(?:," + _FIELD_NC + "){12}$"
_LINE13_GROUPS = "^" + ",".join([_FIELD] * 13) + "$"


def _sql_text(pattern: str) -> str:
    return pattern.replace("'", "''")


_CLASSIFIED = f"""
WITH b AS (SELECT file_name, line_no,
                  CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l0
           FROM result_lines),
s AS (SELECT file_name, line_no,
             CASE WHEN ends_with(l0, chr(13)) THEN substr(l0, 1, length(l0) - 1) ELSE l0 END AS text
      FROM b),
h AS (SELECT file_name, min(line_no) AS header_line_no,
             arg_min(text, line_no) = '{CSV_HEADER}' AS accepted FROM s GROUP BY file_name)
SELECT s.file_name, s.line_no, s.text,
       CASE WHEN s.text = '' THEN 'empty'
            WHEN NOT h.accepted THEN 'header'
            WHEN s.line_no = h.header_line_no THEN 'accepted_header'
            WHEN regexp_full_match(s.text, '{_sql_text(_LINE13)}') THEN 'data'
            ELSE 'fields' END AS kind
FROM s JOIN h USING (file_name)
"""

# Reference SQL (DuckDB): lines the ingest refuses, with the reason.
QUARANTINE_RESULT_LINES_SQL = f"""
SELECT file_name, line_no, kind AS reason, text AS line FROM ({_CLASSIFIED})
WHERE kind IN ('header', 'fields')
"""


def _sql_field(i: int, name: str) -> str:
    raw = f"fs.f{i + 1}"
    value = (
        f"NULLIF(CASE WHEN starts_with({raw}, '\"') "
        f"THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END, '')"
    )
    if name in ("event_year", "event_num_finishers"):
        return f"TRY_CAST({value} AS INTEGER) AS {name}"
    if name == "athlete_birth_year":
        return f"TRY_CAST({value} AS DOUBLE) AS {name}"
    return f"{value} AS {name}"


# Reference SQL (DuckDB): typed rows of the valid data lines of accepted files.
INGEST_RESULT_FILES_SQL = f"""
SELECT file_name, line_no, {", ".join(_sql_field(i, c) for i, c in enumerate(RESULT_COLUMNS))}
FROM (SELECT file_name, line_no,
             regexp_extract(text, '{_sql_text(_LINE13_GROUPS)}', [{", ".join(f"'f{i}'" for i in range(1, 14))}]) AS fs
      FROM ({_CLASSIFIED}) WHERE kind = 'data')
"""

# Reference SQL (DuckDB): the ranking job over the ingested rows.
RANKED_RESULTS_FROM_FILES_SQL = f"""
WITH i AS ({INGEST_RESULT_FILES_SQL}),
t AS (SELECT file_name, line_no, event_year, event_dates, event_name, event_distance, event_num_finishers,
             athlete_performance, athlete_club, athlete_country,
             {sql_parts.BIRTH_YEAR} AS athlete_birth_year, athlete_gender, athlete_age_category,
             {sql_parts.SPEED} AS athlete_avg_speed, athlete_id,
             event_year - {sql_parts.BIRTH_YEAR} AS athlete_age_at_event,
             {sql_parts.DISTANCE_KM} AS event_distance_km
      FROM i),
r AS (SELECT *, {sql_parts.EDITION_RANK} AS rank_in_event FROM t),
m AS (SELECT athlete_age_category, athlete_gender, avg(athlete_avg_speed) AS avg_speed_category
      FROM t WHERE athlete_age_category IS NOT NULL AND athlete_gender IS NOT NULL GROUP BY ALL)
SELECT r.file_name, r.line_no, r.athlete_age_category, r.athlete_gender, r.event_year, r.event_dates,
       r.event_name, r.event_distance, r.event_num_finishers, r.athlete_performance, r.athlete_club,
       r.athlete_country, r.athlete_birth_year, r.athlete_avg_speed, r.athlete_id,
       r.athlete_age_at_event, r.event_distance_km, r.rank_in_event, m.avg_speed_category
FROM r JOIN m ON r.athlete_age_category = m.athlete_age_category AND r.athlete_gender = m.athlete_gender
"""
