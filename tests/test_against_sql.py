"""Each job equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from pacekit import jobs
from pacekit.plans import (
    careers, categories, changes, cleaning, distances, event_names, events, explore, form, history, ingest, podiums,
    profile, quality, results, summaries, users,
)
from pacekit.sources.tables import read_table
from pacekit.streaming import bests, feed, standings
from pacekit.streaming import users as stream_users
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root

CASES = {
    "typed_results": (jobs.typed_results, results.TYPED_RESULTS_SQL),
    "ranked_results": (jobs.ranked_results, results.RANKED_RESULTS_SQL),
    "event_ranks": (jobs.event_ranks, podiums.EVENT_RANKS_SQL),
    "event_podiums": (jobs.event_podiums, podiums.EVENT_PODIUMS_SQL),
    "event_winners": (jobs.event_winners, podiums.EVENT_WINNERS_SQL),
    "podium_summary": (jobs.podium_summary, podiums.PODIUM_SUMMARY_SQL),
    "results_with_podiums": (jobs.results_with_podiums, podiums.RESULTS_WITH_PODIUMS_SQL),
    "most_podiums": (jobs.most_podiums, podiums.MOST_PODIUMS_SQL),
    "country_podium_counts": (jobs.country_podium_counts, podiums.COUNTRY_PODIUM_COUNTS_SQL),
    "category_mean_speed": (jobs.category_mean_speed, categories.CATEGORY_MEAN_SPEED_SQL),
    "speed_diff_from_category": (jobs.speed_diff_from_category, categories.SPEED_DIFF_FROM_CATEGORY_SQL),
    "performance_bands": (jobs.performance_bands, categories.PERFORMANCE_BANDS_SQL),
    "speed_percentile": (jobs.speed_percentile, categories.SPEED_PERCENTILE_SQL),
    "country_speed_stats": (jobs.country_speed_stats, summaries.COUNTRY_SPEED_STATS_SQL),
    "results_with_country_stats": (jobs.results_with_country_stats, summaries.RESULTS_WITH_COUNTRY_STATS_SQL),
    "distances_per_athlete": (jobs.distances_per_athlete, summaries.DISTANCES_PER_ATHLETE_SQL),
    "results_with_distance_count": (jobs.results_with_distance_count, summaries.RESULTS_WITH_DISTANCE_COUNT_SQL),
    "country_segment_summary": (jobs.country_segment_summary, summaries.COUNTRY_SEGMENT_SUMMARY_SQL),
    "event_edition_summary": (jobs.event_edition_summary, summaries.EVENT_EDITION_SUMMARY_SQL),
    "personal_bests": (jobs.personal_bests, summaries.PERSONAL_BESTS_SQL),
    "speed_by_age": (jobs.speed_by_age, summaries.SPEED_BY_AGE_SQL),
    "country_year_trend": (jobs.country_year_trend, summaries.COUNTRY_YEAR_TREND_SQL),
    "club_summary": (jobs.club_summary, summaries.CLUB_SUMMARY_SQL),
    "category_participation_by_year": (jobs.category_participation_by_year,
                                       summaries.CATEGORY_PARTICIPATION_BY_YEAR_SQL),
    "athlete_career_span": (jobs.athlete_career_span, summaries.ATHLETE_CAREER_SPAN_SQL),
    "finisher_count_check": (jobs.finisher_count_check, summaries.FINISHER_COUNT_CHECK_SQL),
    "distance_label_summary": (jobs.distance_label_summary, summaries.DISTANCE_LABEL_SUMMARY_SQL),
    "athlete_country_changes": (jobs.athlete_country_changes, summaries.ATHLETE_COUNTRY_CHANGES_SQL),
    "cumulative_events": (jobs.cumulative_events, history.CUMULATIVE_EVENTS_SQL),
    "previous_speed": (jobs.previous_speed, history.PREVIOUS_SPEED_SQL),
    "running_mean_speed": (jobs.running_mean_speed, history.RUNNING_MEAN_SPEED_SQL),
    "athlete_history": (jobs.athlete_history, history.ATHLETE_HISTORY_SQL),
    "athlete_year_pivot": (jobs.athlete_year_pivot, history.ATHLETE_YEAR_PIVOT_SQL),
    "results_with_year_pivot": (jobs.results_with_year_pivot, history.RESULTS_WITH_YEAR_PIVOT_SQL),
    "athlete_yearly_change": (jobs.athlete_yearly_change, history.ATHLETE_YEARLY_CHANGE_SQL),
    "repeated_results": (jobs.repeated_results, quality.REPEATED_RESULTS_SQL),
    "distinct_results": (jobs.distinct_results, quality.DISTINCT_RESULTS_SQL),
    "results_quality_profile": (jobs.results_quality_profile, quality.RESULTS_QUALITY_PROFILE_SQL),
    "describe_results": (jobs.describe_results, quality.DESCRIBE_RESULTS_SQL),
    "preview_results": (jobs.preview_results, explore.PREVIEW_RESULTS_SQL),
    "results_in_country": (jobs.results_in_country, explore.RESULTS_IN_COUNTRY_SQL),
    "event_year_from_dates": (jobs.event_year_from_dates, explore.EVENT_YEAR_FROM_DATES_SQL),
    "latest_user_records": (jobs.latest_user_records, users.LATEST_USER_RECORDS_SQL),
    "user_recency_numbers": (jobs.user_recency_numbers, users.USER_RECENCY_NUMBERS_SQL),
    "user_version_history": (jobs.user_version_history, users.USER_VERSION_HISTORY_SQL),
    "user_record_repeats": (jobs.user_record_repeats, users.USER_RECORD_REPEATS_SQL),
    "people_older_than": (jobs.people_older_than, users.PEOPLE_OLDER_THAN_SQL),
    "ingest_result_files": (jobs.ingest_result_files, ingest.INGEST_RESULT_FILES_SQL),
    "quarantine_result_lines": (jobs.quarantine_result_lines, ingest.QUARANTINE_RESULT_LINES_SQL),
    "ranked_results_from_files": (jobs.ranked_results_from_files, ingest.RANKED_RESULTS_FROM_FILES_SQL),
    "feed_ingest": (jobs.feed_ingest, feed.FEED_INGEST_SQL),
    "latest_feed_results": (jobs.latest_feed_results, feed.LATEST_FEED_RESULTS_SQL),
    "stream_category_means": (jobs.stream_category_means, feed.STREAM_CATEGORY_MEANS_SQL),
    "stream_hourly_postings": (jobs.stream_hourly_postings, feed.STREAM_HOURLY_POSTINGS_SQL),
    "stream_daily_country_postings": (jobs.stream_daily_country_postings, feed.STREAM_DAILY_COUNTRY_POSTINGS_SQL),
    "stream_athlete_bests": (jobs.stream_athlete_bests, feed.STREAM_ATHLETE_BESTS_SQL),
    "stream_feed_validation": (jobs.stream_feed_validation, feed.STREAM_FEED_VALIDATION_SQL),
    "stream_event_leaderboard": (jobs.stream_event_leaderboard, feed.STREAM_EVENT_LEADERBOARD_SQL),
    "upsert_current_users": (jobs.upsert_current_users, stream_users.UPSERT_CURRENT_USERS_SQL),
    "feed_corrections": (jobs.feed_corrections, feed.FEED_CORRECTIONS_SQL),
    "athlete_profile": (lambda spark, path: profile.athlete_profile(
        read_table(spark, path, "race_results"), history.DEFAULT_YEARS), profile.ATHLETE_PROFILE_SQL),
    "athlete_profile_report": (jobs.athlete_profile_report, profile.ATHLETE_PROFILE_REPORT_SQL),
    "age_graded_speed": (jobs.age_graded_speed, summaries.AGE_GRADED_SPEED_SQL),
    "merge_result_changes": (jobs.merge_result_changes, changes.MERGE_RESULT_CHANGES_SQL),
    "official_standings": (jobs.official_standings, standings.OFFICIAL_STANDINGS_SQL),
    "standardized_results": (jobs.standardized_results, cleaning.STANDARDIZED_RESULTS_SQL),
    "recovered_speeds": (jobs.recovered_speeds, cleaning.RECOVERED_SPEEDS_SQL),
    "related_events": (jobs.related_events, events.RELATED_EVENTS_SQL),
    "athlete_retention": (jobs.athlete_retention, summaries.ATHLETE_RETENTION_SQL),
    "course_record_history": (jobs.course_record_history, events.COURSE_RECORD_HISTORY_SQL),
    "exponential_mean_speed": (jobs.exponential_mean_speed, form.EXPONENTIAL_MEAN_SPEED_SQL),
    "unified_event_names": (jobs.unified_event_names, event_names.UNIFIED_EVENT_NAMES_SQL),
    "personal_best_alerts": (jobs.personal_best_alerts, bests.PERSONAL_BEST_ALERTS_SQL),
    "career_survival": (jobs.career_survival, careers.CAREER_SURVIVAL_SQL),
    "participation_subtotals": (jobs.participation_subtotals, careers.PARTICIPATION_SUBTOTALS_SQL),
    "user_profile_periods": (jobs.user_profile_periods, users.USER_PROFILE_PERIODS_SQL),
    "distance_speed_factors": (jobs.distance_speed_factors, distances.DISTANCE_SPEED_FACTORS_SQL),
}

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root(), f))]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(data_root(), request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    path, con = folder
    job, sql = CASES[name]
    assert_same_rows(job(spark, path), con, sql)


HOT_PATH_CASES = [
    "ranked_results", "event_ranks", "event_podiums", "podium_summary", "most_podiums",
    "country_podium_counts", "speed_percentile", "athlete_profile_report", "ranked_results_from_files",
    "athlete_history", "feed_corrections", "user_recency_numbers", "distance_speed_factors",
]


@pytest.mark.parametrize("name", HOT_PATH_CASES)
def test_rank_jobs_with_hot_groups(spark, name):
    """Groups above 5 rows take the count-based path; results must not change."""
    path = os.path.join(data_root(), "sf0.001")
    job, sql = CASES[name]
    spark.conf.set("pacekit.hotGroupRows", "5")
    try:
        assert_same_rows(job(spark, path), duck(path), sql)
    finally:
        spark.conf.unset("pacekit.hotGroupRows")
