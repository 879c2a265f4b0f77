"""Analytic queries against DuckDB SQL restating their rules, on the smallest tables and the odd ones."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck

from melodata import jobs
from melodata.operators import analytics_sql as sql
from melodata.streaming import windows
from melodata.sources import tables

CASES = {
    "clean_genre": (jobs.clean_genre_table, sql.CLEAN_GENRE_SQL),
    "duration_minutes": (jobs.duration_minutes_table, sql.DURATION_MINUTES_SQL),
    "parse_listen_date": (jobs.parse_listen_date_table, sql.PARSE_LISTEN_DATE_SQL),
    "listener_genre_profile": (jobs.listener_genre_profile_table, sql.LISTENER_GENRE_PROFILE_SQL),
    "genre_share_of_day": (jobs.genre_share_of_day_table, sql.GENRE_SHARE_OF_DAY_SQL),
    "genre_day_over_day": (jobs.genre_day_over_day_table, sql.GENRE_DAY_OVER_DAY_SQL),
    "genre_rolling_7day": (jobs.genre_rolling_7day_table, sql.GENRE_ROLLING_7DAY_SQL),
    "new_vs_returning": (jobs.new_vs_returning_table, sql.NEW_VS_RETURNING_SQL),
    "weekly_retention": (jobs.weekly_retention_table, sql.WEEKLY_RETENTION_SQL),
    "listener_streaks": (jobs.listener_streaks_table, sql.LISTENER_DAILY_STREAKS_SQL),
    "duplicate_listens": (jobs.duplicate_listens_table, sql.DUPLICATE_LISTEN_EVENTS_SQL),
    "orphan_tracks": (jobs.orphan_tracks_table, sql.ORPHAN_TRACK_LISTENS_SQL),
    "unknown_listeners": (jobs.unknown_listeners_table, sql.UNKNOWN_LISTENER_PLAYS_SQL),
    "late_arrivals": (jobs.late_arrivals_table, sql.LATE_LISTEN_ARRIVALS_SQL),
    "source_file_stats": (jobs.source_file_stats_table, sql.SOURCE_FILE_STATS_SQL),
    "invalid_users": (jobs.invalid_users_table, sql.INVALID_USER_VALUES_SQL),
    "user_country": (jobs.user_country_table, sql.USER_COUNTRY_NORMALIZATION_SQL),
    "hourly_histogram": (jobs.hourly_histogram_table, sql.HOURLY_LISTEN_HISTOGRAM_SQL),
    "explicit_share": (jobs.explicit_share_table, sql.EXPLICIT_SHARE_BY_GENRE_SQL),
    "artist_daily_plays": (jobs.artist_daily_plays_table, sql.ARTIST_DAILY_PLAYS_SQL),
    "top_artists": (jobs.top_artists_per_genre_table, sql.TOP_ARTISTS_PER_GENRE_SQL),
    "audio_features": (jobs.audio_features_table, sql.AUDIO_FEATURES_BY_GENRE_SQL),
    "latest_profiles": (jobs.latest_profiles_table, sql.LATEST_USER_PROFILES_SQL),
    "country_genre_kpis": (jobs.country_genre_kpis_table, sql.COUNTRY_GENRE_KPIS_SQL),
    "signup_cohorts": (jobs.signup_cohort_table, sql.SIGNUP_COHORT_PLAYS_SQL),
    "genre_kpis_rollup": (jobs.genre_kpis_rollup_table, sql.GENRE_KPIS_ROLLUP_SQL),
    "trending_tracks": (jobs.trending_tracks_table, sql.TRENDING_TRACKS_SLIDING_SQL),
    "listening_sessions": (jobs.listening_sessions_table, sql.LISTENING_SESSIONS_SQL),
    "late_plays_watermark": (jobs.late_plays_watermark_table, sql.LATE_PLAYS_BEYOND_WATERMARK_SQL),
    "songs_cast_failures": (jobs.songs_cast_failures_table, sql.SONGS_CAST_FAILURES_SQL),
    "dedup_batch": (
        lambda spark, root: windows.dedup_listens(tables.read_listens(spark, root)),
        sql.DEDUP_LISTEN_EVENTS_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    job, query = CASES[name]
    assert_same_rows(job(spark, sf001), duck(sf001).execute(query).fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    job, query = CASES[name]
    assert_same_rows(job(spark, odd_dir), duck(odd_dir).execute(query).fetchall())
