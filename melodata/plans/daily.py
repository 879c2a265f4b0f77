"""The daily batch: staged users, songs and listens in, three published reports and an audit out.

The run reads the raw plays once. The joined plays are reduced to one row per
(date, genre, track, listener) with play counts and millisecond sums; that table
is written to the run's folder and both aggregate reports are computed from it,
so the listens scan and the catalogue join never run twice. The plays count is
the sum of that table's play counts.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from melodata.operators.kpis import KPI_COLUMNS
from melodata.operators.plays import MissingColumnsError, build_plays, with_duration
from melodata.operators.ranking import TOP_GENRES_K, TOP_SONGS_K, top_genres, top_k_per_group
from melodata.session import run_folder
from melodata.sinks import publish

REPORTS = ("genre_kpis", "top_songs", "top_genres")
AUDIT_TABLE = "row_count_audit"
TOP_SONGS_COLUMNS = ("date", "genre", "track_id", "listen_count", "rank")
TOP_GENRES_COLUMNS = (*KPI_COLUMNS, "rank")
# Stored layouts (the date partition column comes last on disk).
REPORT_SCHEMAS = {
    "genre_kpis": "genre string, listen_count bigint, unique_listeners bigint, "
    "total_listening_time double, avg_listening_time_per_user double, date date",
    "top_songs": "genre string, track_id string, listen_count bigint, rank int, date date",
    "top_genres": "genre string, listen_count bigint, unique_listeners bigint, "
    "total_listening_time double, avg_listening_time_per_user double, rank int, date date",
}
REPORT_COLUMNS = {
    "genre_kpis": KPI_COLUMNS,
    "top_songs": TOP_SONGS_COLUMNS,
    "top_genres": TOP_GENRES_COLUMNS,
}


class InputNotReadyError(RuntimeError):
    """An input is missing, empty or lacks a column the reports need; nothing was published."""


@dataclass
class Reports:
    genre_kpis: DataFrame
    top_songs: DataFrame
    top_genres: DataFrame


def check_inputs(users: DataFrame | None, songs: DataFrame, listens: DataFrame) -> None:
    """Stop before publishing when an input is empty or songs lacks the genre or length column."""
    missing = [c for c in ("track_genre", "duration_ms", "track_id") if c not in songs.columns]
    if missing:
        raise InputNotReadyError(f"songs lacks required columns: {', '.join(missing)}")
    for name, df in (("users", users), ("songs", songs), ("listens", listens)):
        if df is not None and df.limit(1).count() == 0:
            raise InputNotReadyError(f"{name} is empty")


def listener_track_counts(plays: DataFrame) -> DataFrame:
    """Plays reduced to (date, genre, track_id, user_id) with play count and length sums.

    Keyed by listener as well as track, the shuffle spreads even a chart-topping
    track over many partitions, and partial aggregation folds repeats map-side.
    """
    return (
        with_duration(plays)
        .groupBy("date", "genre", "track_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("ms").alias("ms_sum"),
            F.count("ms").alias("ms_n"),
        )
    )


def reports_from_counts(counts: DataFrame) -> Reports:
    """The three reports from the (date, genre, track, listener) counts."""
    kpis = counts.groupBy("date", "genre").agg(
        F.sum("n").alias("listen_count"),
        F.count_distinct("user_id").alias("unique_listeners"),
        (F.sum("ms_sum") / F.lit(60_000)).alias("total_listening_time"),
        (F.try_divide(F.sum("ms_sum"), F.sum("ms_n")) / F.lit(60_000)).alias(
            "avg_listening_time_per_user"
        ),
    ).select(*KPI_COLUMNS)
    tracks = counts.groupBy("date", "genre", "track_id").agg(F.sum("n").alias("listen_count"))
    songs_ranked = top_k_per_group(
        tracks, ["date", "genre"], [F.desc("listen_count"), F.asc("track_id")], TOP_SONGS_K
    ).select(*TOP_SONGS_COLUMNS)
    return Reports(kpis, songs_ranked, top_genres(kpis, TOP_GENRES_K))


def report_paths(output_root: str) -> dict[str, str]:
    return {name: posixpath.join(output_root, name) for name in (*REPORTS, AUDIT_TABLE)}


def daily_reports_run(
    spark: SparkSession,
    users: DataFrame,
    songs: DataFrame,
    listens: DataFrame,
    output_root: str,
    users_required: bool = True,
) -> DataFrame:
    """Compute and publish the three reports, then write the row-count audit last.

    The reports don't read ``users``, so a run may go on without any if ``users_required`` is off.

    Every report table is replaced whole, so a rerun on the same input publishes
    identical tables and dates without rows disappear. Returns the audit as read
    back from storage: one row per stage with its row count.
    """
    check_inputs(users if users_required else None, songs, listens)
    paths = report_paths(output_root)
    counts_path = posixpath.join(output_root, "listener_track_counts")
    listener_track_counts(build_plays(listens, songs, with_ms=True)).write.mode("overwrite").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    reports = reports_from_counts(counts)
    publish.replace_all(reports.genre_kpis, paths["genre_kpis"])
    publish.replace_all(reports.top_songs, paths["top_songs"])
    publish.replace_all(reports.top_genres, paths["top_genres"])

    published = {name: read_report(spark, output_root, name) for name in REPORTS}
    stage_counts = [
        ("users", users.count()),
        ("songs", songs.count()),
        ("streams", listens.count()),
        ("plays", int(counts.agg(F.sum("n")).first()[0] or 0)),
        *[(name, df.count()) for name, df in published.items()],
    ]
    audit = spark.createDataFrame(stage_counts, "stage string, row_count bigint")
    audit.coalesce(1).write.mode("overwrite").parquet(paths[AUDIT_TABLE])
    return spark.read.parquet(paths[AUDIT_TABLE])


def read_report(spark: SparkSession, output_root: str, name: str) -> DataFrame:
    """A published report with its columns in report order."""
    path = report_paths(output_root)[name]
    return spark.read.schema(REPORT_SCHEMAS[name]).parquet(path).select(*REPORT_COLUMNS[name])


def compute_reports(listens: DataFrame, songs: DataFrame) -> Reports:
    """The three reports straight from listens and songs, without writing anything."""
    return reports_from_counts(listener_track_counts(build_plays(listens, songs, with_ms=True)))


def on_dates(rows: DataFrame) -> Column:
    """A condition that holds on every ``date`` among ``rows``, NULL included.

    The distinct dates are collected: one for each day of the listening span at most.
    """
    days = [r["date"] for r in rows.select("date").distinct().collect()]
    known = F.coalesce(F.col("date").isin([d for d in days if d is not None]), F.lit(False))
    return known | F.col("date").isNull() if None in days else known


def republish_dates(spark: SparkSession, listens: DataFrame, songs: DataFrame, output_root: str, chosen: Column) -> None:
    """Compute and replace the published reports of all dates that the condition ``chosen`` picks.

    Plays of other dates are filtered out before any aggregation. The plays are read once, for counts from
    which all reports follow. Published dates that have no plays any more are emptied.
    """
    counts_path = posixpath.join(run_folder(spark, "republish"), "listener_track_counts")
    listener_track_counts(build_plays(listens, songs, with_ms=True).where(chosen)).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    reports, present = reports_from_counts(counts), on_dates(counts)
    for name in REPORTS:
        publish.replace_chosen_dates(
            getattr(reports, name), report_paths(output_root)[name], REPORT_SCHEMAS[name], chosen, present
        )


def backfill_date_range(
    spark: SparkSession,
    listens: DataFrame,
    songs: DataFrame,
    output_root: str,
    first: str,
    last: str,
) -> DataFrame:
    """Recompute and republish the three reports for listen dates first..last (inclusive) only.

    NULL dates are outside every range, and published dates outside it are untouched. Returns the
    published genre KPIs of the range.
    """
    in_range = F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    republish_dates(spark, listens, songs, output_root, in_range)
    return read_report(spark, output_root, "genre_kpis").where(in_range)


__all__ = [
    "InputNotReadyError",
    "MissingColumnsError",
    "Reports",
    "backfill_date_range",
    "check_inputs",
    "compute_reports",
    "daily_reports_run",
    "listener_track_counts",
    "on_dates",
    "read_report",
    "reports_from_counts",
    "republish_dates",
]
