"""Runnable jobs: each takes a session and the folder holding the staged tables, returns a DataFrame.

These are the entry points a scheduler or ``spark-submit`` wrapper calls. They read
the Parquet tables under ``root`` and compose the operators; nothing here collects
data to the driver.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodata.operators import (
    alerts,
    artists,
    catalogue,
    charts,
    churn,
    concurrency,
    eventtime,
    fans,
    kpis,
    learning,
    listeners,
    plays,
    profiles,
    quality,
    ranking,
    similarity,
    sketches,
)
from melodata.operators import audit
from melodata.plans import daily, ingest, versions, withdrawal
from melodata.session import checkpoint_root, run_folder
from melodata.sinks import archive, publish, staging
from melodata.sources import landing, tables

# Listens landed before this instant form the first publication of the republish job.
REPUBLISH_CUTOFF = "2024-02-15 00:00:00+00:00"
# Listen dates recomputed by the backfill job, inclusive.
BACKFILL_RANGE = ("2024-02-01", "2024-02-07")
# Plays landed in this half-open span were delivered by mistake.
WITHDRAWN_SPAN = ("2024-02-11 00:00:00+00:00", "2024-02-26 00:00:00+00:00")
# Listeners active before this date are scored for their risk of leaving.
CHURN_CUT_OFF = dt.date(2024, 3, 3)
# Landing objects live under this prefix and are archived under the second one.
ARCHIVE_SOURCE_PREFIX = "data/"
ARCHIVE_DESTINATION_PREFIX = "archive/"


def plays_table(spark: SparkSession, root: str) -> DataFrame:
    """Listens joined to the catalogue with report genre and listen date."""
    return plays.build_plays(tables.read_listens(spark, root), tables.read_songs(spark, root))


def plays_with_ms(spark: SparkSession, root: str) -> DataFrame:
    """Plays with the track length in milliseconds, read once per catalogue row."""
    return plays.build_plays(
        tables.read_listens(spark, root), tables.read_songs(spark, root), with_ms=True
    )


def genre_kpis_report(spark: SparkSession, root: str) -> DataFrame:
    """Report 1: per listen date and genre, plays, listeners, total and mean minutes."""
    return kpis.genre_kpis(plays_with_ms(spark, root))


def top_songs_report(spark: SparkSession, root: str) -> DataFrame:
    """Report 2: the three most played tracks per listen date and genre, sorted."""
    return ranking.sort_top_songs(ranking.top_songs(plays_table(spark, root)))


def top_genres_report(spark: SparkSession, root: str) -> DataFrame:
    """Report 3: the five most played genres per listen date with their KPIs, sorted."""
    return ranking.sort_top_genres(ranking.top_genres(genre_kpis_report(spark, root)))


def track_daily_counts_table(spark: SparkSession, root: str) -> DataFrame:
    """Plays per listen date, genre and track."""
    return kpis.track_daily_counts(plays_table(spark, root))


def _plays_with(spark: SparkSession, root: str, *song_columns: str) -> DataFrame:
    return plays.build_plays(
        tables.read_listens(spark, root), tables.read_songs(spark, root), song_columns=song_columns
    )


def latest_profiles_table(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's latest landed profile, merged into a stored profile table."""
    return staging.merge_profiles(tables.read_users(spark, root), run_folder(spark, "profiles"))


def user_profile_history_table(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct version of each listener profile with its validity interval."""
    return profiles.user_profile_history(tables.read_users(spark, root))


def user_country_table(spark: SparkSession, root: str) -> DataFrame:
    """Raw country spellings mapped to one canonical form, with counts."""
    return profiles.user_country_normalization(tables.read_users(spark, root))


def listener_genre_profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Per listener and genre: plays, minutes and share of the listener's plays."""
    return listeners.listener_genre_profile(plays_with_ms(spark, root))


def country_genre_kpis_table(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per listener country (latest profile) and genre."""
    return listeners.country_genre_kpis(
        plays_table(spark, root), profiles.latest_user_profiles(tables.read_users(spark, root))
    )


def artist_daily_plays_table(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per listen date and individual credited artist."""
    return artists.artist_daily_plays(_plays_with(spark, root, "artists"))


def top_artists_per_genre_table(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played artists of each genre."""
    return artists.top_artists_per_genre(_plays_with(spark, root, "artists"))


def genre_rolling_7day_table(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day plays and listeners per genre and date."""
    return kpis.genre_rolling_7day(plays_table(spark, root))


def genre_day_over_day_table(spark: SparkSession, root: str) -> DataFrame:
    """Each genre's daily plays against the previous calendar day."""
    return kpis.genre_day_over_day(genre_kpis_report(spark, root))


def genre_share_of_day_table(spark: SparkSession, root: str) -> DataFrame:
    """Each genre's share of its date's plays."""
    return kpis.genre_share_of_day(genre_kpis_report(spark, root))


def genre_kpis_rollup_table(spark: SparkSession, root: str) -> DataFrame:
    """Genre KPIs per week, per genre and in total."""
    return kpis.genre_kpis_rollup(plays_with_ms(spark, root))


def new_vs_returning_table(spark: SparkSession, root: str) -> DataFrame:
    """Per date, first-time and returning listeners."""
    return listeners.new_vs_returning_listeners(tables.read_listens(spark, root))


def weekly_retention_table(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention of listeners by week of first play."""
    return listeners.weekly_retention_cohorts(tables.read_listens(spark, root))


def listener_streaks_table(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's longest run of consecutive active days."""
    return listeners.listener_daily_streaks(tables.read_listens(spark, root))


def listening_sessions_table(spark: SparkSession, root: str) -> DataFrame:
    """Listening sessions split by gaps over thirty minutes."""
    return listeners.listening_sessions(tables.read_listens(spark, root))


def signup_cohort_table(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per sign-up month and listen month."""
    return listeners.signup_cohort_plays(
        tables.read_listens(spark, root), profiles.latest_user_profiles(tables.read_users(spark, root))
    )


def hourly_histogram_table(spark: SparkSession, root: str) -> DataFrame:
    """Plays per UTC hour of day and genre."""
    listens = tables.read_listens(spark, root)
    timed = plays.build_plays(listens, tables.read_songs(spark, root), listen_columns=("listen_time",))
    return eventtime.hourly_listen_histogram(timed)


def trending_tracks_table(spark: SparkSession, root: str) -> DataFrame:
    """Top five tracks of every 24-hour window sliding by six hours."""
    return eventtime.trending_tracks_sliding(tables.read_listens(spark, root))


def late_plays_watermark_table(spark: SparkSession, root: str) -> DataFrame:
    """Plays a two-day watermark would drop when files are processed in landing order."""
    return eventtime.late_plays_beyond_watermark(tables.read_listens(spark, root))


def songs_cast_failures_table(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogue column, values failing conversion to the intended type; the typed catalogue is written without them."""
    songs = tables.read_songs(spark, root)
    quality.typed_songs(songs).write.parquet(run_folder(spark, "typed_songs"))
    return quality.songs_cast_failures(songs)


def duplicate_listens_table(spark: SparkSession, root: str) -> DataFrame:
    """Play events occurring more than once."""
    return quality.duplicate_listen_events(tables.read_listens(spark, root))


def orphan_tracks_table(spark: SparkSession, root: str) -> DataFrame:
    """Listened track ids missing from the catalogue and how they could match."""
    return quality.orphan_track_listens(tables.read_listens(spark, root), tables.read_songs(spark, root))


def unknown_listeners_table(spark: SparkSession, root: str) -> DataFrame:
    """Per date, plays by NULL or unknown listeners."""
    return quality.unknown_listener_plays(tables.read_listens(spark, root), tables.read_users(spark, root))


def late_arrivals_table(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of landing lag in days."""
    return quality.late_listen_arrivals(tables.read_listens(spark, root))


def invalid_users_table(spark: SparkSession, root: str) -> DataFrame:
    """Listener rows with implausible values, as quarantined beside the plausible ones."""
    _, invalid = staging.split_users(tables.read_users(spark, root), run_folder(spark, "users"))
    return invalid


def source_file_stats_table(spark: SparkSession, root: str) -> DataFrame:
    """Per landed listens file: rows, bad times, date span and listeners."""
    return quality.source_file_stats(tables.read_listens(spark, root))


def typed_listens_table(spark: SparkSession, root: str) -> DataFrame:
    """Listens with a readable time as typed play events, staged beside the quarantined rest."""
    typed, _ = staging.append_listens(tables.read_listens(spark, root), run_folder(spark, "typed_listens"))
    return typed


def clean_genre_table(spark: SparkSession, root: str) -> DataFrame:
    """Every raw genre label with its report genre."""
    return catalogue.clean_genre_mapping(tables.read_songs(spark, root))


def parse_listen_date_table(spark: SparkSession, root: str) -> DataFrame:
    """Every raw listen_time text with its UTC date."""
    return catalogue.listen_date_mapping(tables.read_listens(spark, root))


def duration_minutes_table(spark: SparkSession, root: str) -> DataFrame:
    """Every raw duration_ms text as track minutes."""
    return catalogue.duration_minutes_mapping(tables.read_songs(spark, root))


def canonical_songs_table(spark: SparkSession, root: str) -> DataFrame:
    """One catalogue row per track with its genres."""
    return catalogue.canonical_song_listing(tables.read_songs(spark, root))


def audio_features_table(spark: SparkSession, root: str) -> DataFrame:
    """Mean audio features per genre."""
    return catalogue.audio_features_by_genre(tables.read_songs(spark, root))


def explicit_share_table(spark: SparkSession, root: str) -> DataFrame:
    """Share of explicit plays per date and genre."""
    return catalogue.explicit_share_by_genre(_plays_with(spark, root, "explicit"))


def approx_listeners_table(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct listeners per date and genre from stored sketches, which later batches can be merged with."""
    path = run_folder(spark, "listener_sketches")
    sketches.listener_sketches(plays_table(spark, root)).write.parquet(path)
    return sketches.approx_unique_listeners(spark.read.parquet(path))


def duration_quantiles_table(spark: SparkSession, root: str) -> DataFrame:
    """Approximate play-minute quantiles per genre."""
    return sketches.approx_duration_quantiles(plays_with_ms(spark, root))


def heavy_hitters_table(spark: SparkSession, root: str) -> DataFrame:
    """Tracks holding at least 0.1% of plays."""
    return sketches.heavy_hitter_tracks(tables.read_listens(spark, root))


def sample_plays_table(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible one-percent sample of plays."""
    # Row positions in the files identify plays, so the scan is used as stored.
    return sketches.sample_plays(
        tables.read_listens(spark, root, spread_rows=False), tables.read_songs(spark, root)
    )


def distinct_tracks_table(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct tracks per listener."""
    return sketches.approx_distinct_tracks_per_listener(tables.read_listens(spark, root))


def artist_components_table(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of collaborating artists."""
    checkpoint_root(spark)
    return artists.artist_collaboration_components(tables.read_songs(spark, root))


def artist_pagerank_table(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of artists over the collaboration graph."""
    checkpoint_root(spark)
    return artists.artist_pagerank(tables.read_songs(spark, root))


def _run_daily(spark: SparkSession, root: str, output_root: str) -> DataFrame:
    return daily.daily_reports_run(
        spark,
        tables.read_users(spark, root),
        tables.read_songs(spark, root),
        tables.read_listens(spark, root),
        output_root,
    )


def daily_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole daily batch: publish the three reports under a fresh run folder; returns the audit."""
    return _run_daily(spark, root, run_folder(spark, "daily_reports"))


def row_count_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the inputs, the plays and the three reports, stored next to the reports."""
    return _run_daily(spark, root, run_folder(spark, "row_count_audit"))


def schema_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Column names and types of every input, stage and published report, one row per column."""
    users = tables.read_users(spark, root)
    songs = tables.read_songs(spark, root)
    listens = tables.read_listens(spark, root)
    reports = daily.compute_reports(listens, songs)
    stages = {
        "users": users,
        "songs": songs,
        "streams": listens,
        "plays": plays.build_plays(listens, songs),
        "genre_kpis": reports.genre_kpis,
        "top_songs": ranking.sort_top_songs(reports.top_songs),
        "top_genres": ranking.sort_top_genres(reports.top_genres),
    }
    return audit.schema_audit(spark, stages)


def republish_top_songs_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish top songs from early-landed listens, then from all; returns the published table."""
    output_root = run_folder(spark, "republish_reports")
    listens = tables.read_listens(spark, root)
    songs = tables.read_songs(spark, root)
    early = listens.where(F.col("landed_at") < F.lit(REPUBLISH_CUTOFF).cast("timestamp"))
    for batch in (early, listens):
        reports = daily.compute_reports(batch, songs)
        publish.replace_dates(reports.top_songs, daily.report_paths(output_root)["top_songs"])
    return ranking.sort_top_songs(daily.read_report(spark, output_root, "top_songs"))


def backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Full run, then a backfill of one week of listen dates; returns the week's genre KPIs."""
    output_root = run_folder(spark, "backfill")
    listens = tables.read_listens(spark, root)
    songs = tables.read_songs(spark, root)
    daily.daily_reports_run(spark, tables.read_users(spark, root), songs, listens, output_root)
    first, last = BACKFILL_RANGE
    return daily.backfill_date_range(spark, listens, songs, output_root, first, last)


def withdraw_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish all plays, take back those of mistaken files, and return the genre KPI rows that this changed."""
    output_root = run_folder(spark, "withdrawal_reports")
    listens, songs = tables.read_listens(spark, root), tables.read_songs(spark, root)
    daily.daily_reports_run(spark, tables.read_users(spark, root), songs, listens, output_root)
    first, end = (F.lit(x).cast("timestamp") for x in WITHDRAWN_SPAN)
    withdrawn = (F.col("landed_at") >= first) & (F.col("landed_at") < end)
    return withdrawal.withdraw_plays(spark, listens, songs, output_root, withdrawn)


def weekly_chart_table(spark: SparkSession, root: str) -> DataFrame:
    """Weekly top-100 track chart with each track's history on it."""
    return charts.weekly_track_chart(tables.read_listens(spark, root), tables.read_songs(spark, root))


def next_tracks_table(spark: SparkSession, root: str) -> DataFrame:
    """The five tracks most often played right after each track."""
    return charts.next_track_transitions(tables.read_listens(spark, root))


def skip_rates_table(spark: SparkSession, root: str) -> DataFrame:
    """How much of each track its listeners hear."""
    return charts.track_skip_rates(tables.read_listens(spark, root), tables.read_songs(spark, root))


def concurrent_plays_table(spark: SparkSession, root: str) -> DataFrame:
    """The most plays running at the same moment of each date."""
    return concurrency.peak_concurrent_plays(tables.read_listens(spark, root), tables.read_songs(spark, root))


def report_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the reports as one version per landing day; returns the plays that each version changed."""
    out = run_folder(spark, "report_versions")
    versions.publish_versions(spark, tables.read_listens(spark, root), tables.read_songs(spark, root), out)
    return versions.version_changes(spark, out)


def play_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the genre KPIs, then list the days on which a genre's plays left its recent normal."""
    out = run_folder(spark, "play_alerts")
    publish.replace_all(genre_kpis_report(spark, root), daily.report_paths(out)["genre_kpis"])
    return alerts.genre_play_alerts(daily.read_report(spark, out, "genre_kpis"))


def payout_shares_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish each month's statement of artists' shares, replacing an earlier one whole; returns all statements."""
    shares = fans.artist_payout_shares(tables.read_listens(spark, root), tables.read_songs(spark, root))
    path = run_folder(spark, "payout_shares")
    shares.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    return spark.read.schema(shares.schema).parquet(path).select(*shares.columns)


def listener_recap_table(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's plays, favourites and place among the fans of the favourite artist."""
    return fans.listener_recap(tables.read_listens(spark, root), tables.read_songs(spark, root))


def validate_landing_job(spark: SparkSession, root: str) -> DataFrame:
    """Check the rows of every accepted landing file and set aside those that can't be used."""
    return landing.validate_landing(tables.read_table(spark, root, "landing_folder"), run_folder(spark, "validated"))


def warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """Load plays and their dimensions into warehouse tables; returns the plays."""
    return staging.load_warehouse(
        tables.read_listens(spark, root),
        tables.read_songs(spark, root),
        tables.read_users(spark, root),
        run_folder(spark, "warehouse"),
    )


def landing_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    """Every landing object a daily run takes as CSV input, with size and arrival time."""
    return landing.landing_manifest(tables.read_landing_files(spark, root))


def dataset_readiness_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether users, songs and streams each have at least one CSV object."""
    return landing.dataset_readiness(tables.read_landing_files(spark, root))


def landing_file_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdict and data row count of every landing object."""
    return landing.landing_file_report(tables.read_landing_files(spark, root))


def _stage(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    folder = run_folder(spark, f"stage_{dataset}")
    staged_path = posixpath.join(folder, dataset)
    landing.write_staged(
        spark,
        tables.read_landing_files(spark, root),
        dataset,
        staged_path,
        report_path=posixpath.join(folder, "landing_file_report"),
    )
    return spark.read.schema(landing.staged_schema(dataset)).parquet(staged_path)


def stage_streams_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge every valid streams CSV object into one staged table aligned by column name."""
    return _stage(spark, root, "streams")


def stage_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge every valid users CSV object into one staged table aligned by column name."""
    return _stage(spark, root, "users")


def merge_landing_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the files of a landing folder with all the columns that any of them carries; returns the columns."""
    return landing.merge_all_columns(tables.read_table(spark, root, "landing_folder"), run_folder(spark, "merged"))


def stage_songs_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge every valid songs CSV object into one staged table aligned by column name."""
    return _stage(spark, root, "songs")


def landing_to_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw landing objects to published reports; returns the published genre KPIs."""
    return ingest.landing_to_reports_run(
        spark, tables.read_landing_files(spark, root), run_folder(spark, "landing_to_reports")
    )


def archive_path_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive destination of every landing object under the landing prefix."""
    return archive.archive_destinations(
        tables.read_landing_files(spark, root), ARCHIVE_SOURCE_PREFIX, ARCHIVE_DESTINATION_PREFIX
    )


def _fit(spark: SparkSession, job: str, fit) -> DataFrame:
    folder = run_folder(spark, job)
    result = fit(posixpath.join(folder, "models"))
    result.metrics.write.mode("overwrite").parquet(posixpath.join(folder, "metrics"))
    return result.predictions


def genre_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Held-out tracks with the genre a model trained on audio features predicts."""
    songs = tables.read_songs(spark, root)
    return _fit(spark, "genre_model", lambda d: learning.genre_from_audio_features(songs, d))


def popularity_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Held-out tracks with the popularity a model trained on audio features predicts."""
    songs = tables.read_songs(spark, root)
    return _fit(spark, "popularity_model", lambda d: learning.popularity_from_audio_features(songs, d))


def taste_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's taste segment from genre play shares."""
    profile = listener_genre_profile_table(spark, root)
    return _fit(spark, "taste_clusters", lambda d: learning.listener_taste_clusters(profile, d))


def churn_risk_job(spark: SparkSession, root: str) -> DataFrame:
    """Each active listener's chance of playing nothing in the four weeks from the cut-off date on."""
    path = posixpath.join(run_folder(spark, "play_days"), "play_days")
    churn.play_days(tables.read_table(spark, root, tables.LISTENS)).write.parquet(path)
    return _fit(spark, "churn_risk", lambda d: churn.churn_risk(spark.read.parquet(path), CHURN_CUT_OFF, d))


def similar_tracks_job(spark: SparkSession, root: str) -> DataFrame:
    """Per track, the ten tracks with the most similar listener sets (exact Jaccard)."""
    checkpoint_root(spark)
    return similarity.similar_tracks(tables.read_listens(spark, root))


def recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten unplayed tracks per listener from implicit play counts."""
    checkpoint_root(spark)
    listens = tables.read_listens(spark, root)
    return _fit(spark, "recommendations", lambda d: learning.track_recommendations(listens, d))
