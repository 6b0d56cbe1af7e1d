"""Runnable jobs: each reads the tables it needs from a data folder and returns its result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the input
tables as ``<name>.parquet``. Jobs whose purpose is to produce a table (ranked
results, deduplicated records, ingested files, streaming outputs) write it as a
Parquet table in a fresh folder under the shared checkpoint folder and return
the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacekit.plans import (
    ability,
    ability_ranking,
    careers,
    categories,
    changes,
    cleaning,
    distances,
    event_names,
    events,
    explore,
    form,
    history,
    ingest,
    podiums,
    prediction,
    profile,
    quality,
    ratings,
    results,
    summaries,
    users,
)
from pacekit.settings import fresh_location
from pacekit.streaming import bests, feed
from pacekit.streaming import standings as stream_standings
from pacekit.streaming import tables as stream_tables
from pacekit.streaming import users as stream_users
from pacekit.sources.loader import LoadedTables
from pacekit.sources.tables import read_table, write_table


def _results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "race_results")


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_records")


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return write_table(df, fresh_location(spark, "tables", name))


# Cleaning and ranking ------------------------------------------------------

def typed_results(spark, tables_dir):
    return results.typed_results(_results(spark, tables_dir))


def ranked_results(spark, tables_dir):
    return _written(spark, results.ranked_results(_results(spark, tables_dir)), "ranked_results")


def event_ranks(spark, tables_dir):
    return podiums.event_ranks(_results(spark, tables_dir))


def event_podiums(spark, tables_dir):
    return podiums.event_podiums(_results(spark, tables_dir))


def event_winners(spark, tables_dir):
    return podiums.event_winners(_results(spark, tables_dir))


def podium_summary(spark, tables_dir):
    return podiums.podium_summary(_results(spark, tables_dir))


def results_with_podiums(spark, tables_dir):
    return podiums.results_with_podiums(_results(spark, tables_dir))


def most_podiums(spark, tables_dir):
    return podiums.most_podiums(_results(spark, tables_dir))


def country_podium_counts(spark, tables_dir):
    return podiums.country_podium_counts(_results(spark, tables_dir))


def standardized_results(spark, tables_dir):
    return _written(spark, cleaning.standardized_results(_results(spark, tables_dir)), "standardized_results")


def recovered_speeds(spark, tables_dir):
    return cleaning.recovered_speeds(_results(spark, tables_dir))


def merge_result_changes(spark, tables_dir):
    merged = changes.merge_result_changes(
        _results(spark, tables_dir), read_table(spark, tables_dir, "result_feed"),
        read_table(spark, tables_dir, "result_withdrawals"))
    return _written(spark, merged, "merged_results")


# Events ----------------------------------------------------------------------

def related_events(spark, tables_dir):
    return events.related_events(_results(spark, tables_dir))


def course_record_history(spark, tables_dir):
    return events.course_record_history(_results(spark, tables_dir))


def event_year_matrix(spark, tables_dir):
    return events.event_year_matrix(_results(spark, tables_dir))


# Categories ------------------------------------------------------------------

def category_mean_speed(spark, tables_dir):
    return categories.category_mean_speed(_results(spark, tables_dir))


def speed_diff_from_category(spark, tables_dir):
    return categories.speed_diff_from_category(_results(spark, tables_dir))


def performance_bands(spark, tables_dir):
    return categories.performance_bands(_results(spark, tables_dir))


def speed_percentile(spark, tables_dir):
    return categories.speed_percentile(_results(spark, tables_dir))


# Summaries -------------------------------------------------------------------

def country_speed_stats(spark, tables_dir):
    return summaries.country_speed_stats(_results(spark, tables_dir))


def results_with_country_stats(spark, tables_dir):
    return summaries.results_with_country_stats(_results(spark, tables_dir))


def distances_per_athlete(spark, tables_dir):
    return summaries.distances_per_athlete(_results(spark, tables_dir))


def results_with_distance_count(spark, tables_dir):
    return summaries.results_with_distance_count(_results(spark, tables_dir))


def country_segment_summary(spark, tables_dir):
    return summaries.country_segment_summary(_results(spark, tables_dir))


def event_edition_summary(spark, tables_dir):
    return summaries.event_edition_summary(_results(spark, tables_dir))


def personal_bests(spark, tables_dir):
    return summaries.personal_bests(_results(spark, tables_dir))


def speed_by_age(spark, tables_dir):
    return summaries.speed_by_age(_results(spark, tables_dir))


def country_year_trend(spark, tables_dir):
    return summaries.country_year_trend(_results(spark, tables_dir))


def club_summary(spark, tables_dir):
    return summaries.club_summary(_results(spark, tables_dir))


def category_participation_by_year(spark, tables_dir):
    return summaries.category_participation_by_year(_results(spark, tables_dir))


def athlete_career_span(spark, tables_dir):
    return summaries.athlete_career_span(_results(spark, tables_dir))


def finisher_count_check(spark, tables_dir):
    return summaries.finisher_count_check(_results(spark, tables_dir))


def distance_label_summary(spark, tables_dir):
    return summaries.distance_label_summary(_results(spark, tables_dir))


def athlete_country_changes(spark, tables_dir):
    return summaries.athlete_country_changes(_results(spark, tables_dir))


def athlete_retention(spark, tables_dir):
    return summaries.athlete_retention(_results(spark, tables_dir))


# Histories and pivots ----------------------------------------------------------

def cumulative_events(spark, tables_dir):
    return history.cumulative_events(_results(spark, tables_dir))


def previous_speed(spark, tables_dir):
    return history.previous_speed(_results(spark, tables_dir))


def running_mean_speed(spark, tables_dir):
    return history.running_mean_speed(_results(spark, tables_dir))


def athlete_history(spark, tables_dir):
    return history.athlete_history(_results(spark, tables_dir))


def athlete_year_pivot(spark, tables_dir):
    return history.athlete_year_pivot(_results(spark, tables_dir))


def results_with_year_pivot(spark, tables_dir):
    return history.results_with_year_pivot(_results(spark, tables_dir))


def athlete_yearly_change(spark, tables_dir):
    return history.athlete_yearly_change(_results(spark, tables_dir))


# Quality ---------------------------------------------------------------------

def repeated_results(spark, tables_dir):
    return quality.repeated_results(_results(spark, tables_dir))


def distinct_results(spark, tables_dir):
    return _written(spark, quality.distinct_results(_results(spark, tables_dir)), "distinct_results")


def results_quality_profile(spark, tables_dir):
    return quality.results_quality_profile(_results(spark, tables_dir))


def describe_results(spark, tables_dir):
    return quality.describe_results(_results(spark, tables_dir))


# Exploration -------------------------------------------------------------------

def preview_results(spark, tables_dir):
    return explore.preview_results(_results(spark, tables_dir))


def sampled_results(spark, tables_dir):
    return explore.sampled_results(_results(spark, tables_dir))


def results_in_country(spark, tables_dir):
    return explore.results_in_country(_results(spark, tables_dir))


def event_year_from_dates(spark, tables_dir):
    return explore.event_year_from_dates(_results(spark, tables_dir))


def approx_distinct_athletes_by_country(spark, tables_dir):
    return explore.approx_distinct_athletes_by_country(_results(spark, tables_dir))


def approx_distinct_athletes_per_event(spark, tables_dir):
    return explore.approx_distinct_athletes_per_event(_results(spark, tables_dir))


def approx_speed_quantiles_by_category(spark, tables_dir):
    return explore.approx_speed_quantiles_by_category(_results(spark, tables_dir))


def approx_edition_median_speed(spark, tables_dir):
    return explore.approx_edition_median_speed(_results(spark, tables_dir))


# Users and people ------------------------------------------------------------

def latest_user_records(spark, tables_dir):
    return _written(spark, users.latest_user_records(_users(spark, tables_dir)), "latest_user_records")


def user_recency_numbers(spark, tables_dir):
    return users.user_recency_numbers(_users(spark, tables_dir))


def user_version_history(spark, tables_dir):
    return users.user_version_history(_users(spark, tables_dir))


def user_profile_periods(spark, tables_dir):
    return users.user_profile_periods(_users(spark, tables_dir))


def user_record_repeats(spark, tables_dir):
    return users.user_record_repeats(_users(spark, tables_dir))


def people_older_than(spark, tables_dir):
    return users.people_older_than(read_table(spark, tables_dir, "people"))


# Landed CSV files ------------------------------------------------------------

def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "result_lines")


def _loaded_tables(spark, name: str, target: str | None = None) -> LoadedTables:
    root = target.rstrip("/") if target else fresh_location(spark, "tables", name)
    return LoadedTables(lines=f"{root}/lines", manifest=f"{root}/manifest")


def ingest_result_files(spark, tables_dir, target=None):
    """Load landed files; with a ``target`` folder, add only those that no earlier run loaded there."""
    rows, _ = ingest.load_and_read(_lines(spark, tables_dir), _loaded_tables(spark, "ingest_result_files", target))
    return rows


def quarantine_result_lines(spark, tables_dir):
    _, refused = ingest.load_and_read(_lines(spark, tables_dir), _loaded_tables(spark, "quarantine_result_lines"))
    return refused


def ranked_results_from_files(spark, tables_dir):
    rows, _ = ingest.load_and_read(_lines(spark, tables_dir), _loaded_tables(spark, "ranked_results_from_files"))
    return _written(spark, ingest.rank_loaded_rows(rows), "ranked_results_from_files")


def read_results_inferred(spark, tables_dir):
    staging = f"{fresh_location(spark, 'tables', 'read_results_inferred')}/lines"
    return ingest.read_inferred(spark, _lines(spark, tables_dir), staging)


# Streaming jobs --------------------------------------------------------------
# Each runs its stream over the files present (an available-now trigger) into
# output and checkpoint folders and returns the resulting table. The folders are
# fresh ones; a job that takes a ``target`` folder keeps both there, and a later run
# with the same target goes on where the last one stopped.

def _feed_stream(spark, tables_dir):
    return feed.read_feed(spark, f"{tables_dir.rstrip('/')}/result_feed*.parquet")


def _stream_folders(spark, name: str, target: str | None = None) -> tuple[str, str]:
    root = target.rstrip("/") if target else fresh_location(spark, "streams", name)
    return f"{root}/table", f"{root}/checkpoint"


def _run_keyed(spark, stream, name, keys):
    table, checkpoint = _stream_folders(spark, name)
    stream_tables.start_keyed(stream, table, checkpoint).awaitTermination()
    return stream_tables.read_current(spark, table, keys, schema=stream.schema)


def _run_append(spark, stream, name, schema, target=None):
    table, checkpoint = _stream_folders(spark, name, target)
    stream_tables.start_append(stream, table, checkpoint).awaitTermination()
    return spark.read.schema(schema).parquet(table)


def feed_ingest(spark, tables_dir, target=None):
    postings = feed.distinct_postings(_feed_stream(spark, tables_dir))
    return _run_append(spark, postings, "feed_ingest", feed.FEED_SCHEMA, target)


def latest_feed_results(spark, tables_dir):
    table, checkpoint = _stream_folders(spark, "latest_feed_results")
    upserts = feed.latest_postings_stream(_feed_stream(spark, tables_dir))
    stream_tables.start_keyed(upserts, table, checkpoint).awaitTermination()
    return feed.latest_from_changes(stream_tables.read_changes(spark, table, schema=upserts.schema))


def stream_category_means(spark, tables_dir):
    postings = feed.distinct_postings(_feed_stream(spark, tables_dir))
    return _run_keyed(spark, feed.category_means_stream(postings), "stream_category_means",
                      ["athlete_age_category", "athlete_gender"])


def stream_hourly_postings(spark, tables_dir):
    postings = feed.distinct_postings(_feed_stream(spark, tables_dir))
    return _run_keyed(spark, feed.hourly_postings_stream(postings), "stream_hourly_postings",
                      ["window_start", "window_end"])


def stream_daily_country_postings(spark, tables_dir):
    postings = feed.distinct_postings(_feed_stream(spark, tables_dir))
    return _run_keyed(spark, feed.daily_country_postings_stream(postings), "stream_daily_country_postings",
                      ["day", "athlete_country"])


def stream_athlete_bests(spark, tables_dir):
    postings = feed.distinct_postings(_feed_stream(spark, tables_dir))
    return _run_keyed(spark, feed.athlete_bests_stream(postings), "stream_athlete_bests", ["athlete_id"])


def stream_feed_validation(spark, tables_dir):
    postings = feed.distinct_postings(_feed_stream(spark, tables_dir))
    bad = feed.bad_postings_stream(postings)
    return _run_append(spark, bad, "stream_feed_validation", bad.schema)


def stream_event_leaderboard(spark, tables_dir):
    root = fresh_location(spark, "streams", "stream_event_leaderboard")
    upserts = feed.latest_postings_stream(_feed_stream(spark, tables_dir))
    query = (
        upserts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(feed.leaderboard_updater(f"{root}/latest", f"{root}/board"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return feed.current_leaderboard(stream_tables.read_changes(spark, f"{root}/board", schema=feed.BOARD_SCHEMA))


def official_standings(spark, tables_dir, target=None):
    """Current standings; the withdrawn results, with their reasons, are written as a table of their own."""
    withdrawals = stream_standings.read_withdrawals(spark, f"{tables_dir.rstrip('/')}/result_withdrawals*.parquet")
    table, checkpoint = _stream_folders(spark, "official_standings", target)
    stream = stream_standings.result_states(_feed_stream(spark, tables_dir), withdrawals)
    stream_tables.start_keyed(stream, table, checkpoint).awaitTermination()
    states = stream_tables.read_current(spark, table, feed.IDENTITY, schema=stream.schema)
    _written(spark, stream_standings.withdrawn_results(states), "withdrawn_results")
    return stream_standings.standings(states)


def upsert_current_users(spark, tables_dir, target=None):
    records = stream_users.read_user_records(spark, f"{tables_dir.rstrip('/')}/user_records*.parquet")
    table, checkpoint = _stream_folders(spark, "upsert_current_users", target)
    stream = stream_users.current_users_stream(records)
    stream_tables.start_keyed(stream, table, checkpoint).awaitTermination()
    return stream_users.current_users(stream_tables.read_changes(spark, table, schema=stream.schema))


# Form, careers and event names ------------------------------------------------

def exponential_mean_speed(spark, tables_dir):
    return form.exponential_mean_speed(_results(spark, tables_dir))


def unified_event_names(spark, tables_dir):
    return event_names.unified_event_names(_results(spark, tables_dir))


def distance_speed_factors(spark, tables_dir):
    return distances.distance_speed_factors(_results(spark, tables_dir))


def career_survival(spark, tables_dir):
    return careers.career_survival(_results(spark, tables_dir))


def participation_subtotals(spark, tables_dir):
    return careers.participation_subtotals(_results(spark, tables_dir))


def athlete_rating_history(spark, tables_dir):
    return ratings.athlete_rating_history(_results(spark, tables_dir))


def personal_best_alerts(spark, tables_dir, target=None):
    """A later run with the same ``target`` reads only postings that are new, and returns all alerts."""
    postings = _run_append(spark, feed.distinct_postings(_feed_stream(spark, tables_dir)), "alert_postings",
                           feed.FEED_SCHEMA, target)
    return bests.personal_best_alerts(postings, _results(spark, tables_dir))


# Feed audit and athlete profile ------------------------------------------------

def feed_corrections(spark, tables_dir):
    return feed.feed_corrections(read_table(spark, tables_dir, "result_feed"))


def athlete_profile(spark, tables_dir):
    return profile.athlete_profile(_results(spark, tables_dir))


def athlete_profile_report(spark, tables_dir):
    return profile.athlete_profile_report(_results(spark, tables_dir))


# Models --------------------------------------------------------------------

def adjusted_athlete_ability(spark, tables_dir):
    return ability.adjusted_athlete_ability(_results(spark, tables_dir))


def athlete_ability_ranking(spark, tables_dir):
    return ability_ranking.athlete_ability_ranking(_results(spark, tables_dir))


def speed_prediction_model(spark, tables_dir):
    return prediction.speed_prediction_model(_results(spark, tables_dir))


def edition_difficulty(spark, tables_dir):
    return ability.edition_difficulty(_results(spark, tables_dir))


def age_graded_speed(spark, tables_dir):
    return summaries.age_graded_speed(_results(spark, tables_dir))
