"""The weekly track chart, what listeners play next, and how much of each track they hear."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from melodata.functions import duration_minutes, listen_date, listen_timestamp, week_start
from melodata.operators.ranking import top_k_per_group

CHART_SIZE = 100
NEXT_TRACKS = 5
# Plays further apart than this do not follow each other.
LONGEST_GAP = dt.timedelta(minutes=30)


def weekly_track_chart(listens: DataFrame, songs: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Each week's most played catalogue tracks, with last week's rank, best rank so far and weeks on the chart.

    Weeks start on Monday. Plays are counted before the join with the catalogue, so a track that is
    listed several times counts once, and the join moves one row per week and track.
    """
    plays = listens.select("track_id", week_start(listen_date(F.col("listen_time"))).alias("week"))
    counts = plays.where("week IS NOT NULL").groupBy("week", "track_id").agg(F.count(F.lit(1)).alias("listen_count"))
    known = counts.join(songs.select("track_id"), "track_id", "left_semi")
    chart = top_k_per_group(known, ["week"], [F.desc("listen_count"), F.asc("track_id")], size)
    history = Window.partitionBy("track_id").orderBy("week")
    before = F.lag("week").over(history) == F.date_sub("week", 7)
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return chart.select(
        "week",
        "rank",
        "track_id",
        "listen_count",
        F.when(before, F.lag("rank").over(history)).alias("last_rank"),
        F.min("rank").over(so_far).alias("best_rank"),
        F.count(F.lit(1)).over(so_far).alias("weeks_on_chart"),
    )


def next_track_transitions(listens: DataFrame, k: int = NEXT_TRACKS) -> DataFrame:
    """For each track, the ``k`` other tracks most often played right after it within half an hour.

    Replayed events count once. ``share`` is of all transitions from the track, also those beyond ``k``.
    """
    plays = (
        listens.select("user_id", "track_id", listen_timestamp(F.col("listen_time")).alias("ts"))
        .where("user_id IS NOT NULL AND track_id IS NOT NULL AND ts IS NOT NULL")
        .distinct()
    )
    following = Window.partitionBy("user_id").orderBy("ts", "track_id")
    pairs = plays.select(
        "track_id", "ts", F.lead("track_id").over(following).alias("next_track_id"), F.lead("ts").over(following).alias("next_ts")
    ).where((F.col("next_ts") <= F.col("ts") + F.lit(LONGEST_GAP)) & (F.col("track_id") != F.col("next_track_id")))
    counts = pairs.groupBy("track_id", "next_track_id").agg(F.count(F.lit(1)).alias("n_pairs"))
    shared = counts.withColumn("share", F.col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy("track_id")))
    best = top_k_per_group(shared, ["track_id"], [F.desc("n_pairs"), F.asc("next_track_id")], k)
    return best.select("track_id", "rank", "next_track_id", "n_pairs", "share")


def track_lengths(songs: DataFrame) -> DataFrame:
    """(track_id, minutes): the greatest readable length among a track's listings, NULL if none is."""
    return songs.groupBy("track_id").agg(F.max(duration_minutes(F.col("duration_ms"))).alias("minutes"))


def track_skip_rates(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays of each track, how many were cut short by the listener's next play, and the minutes heard.

    Tracks that a listener starts at the same instant share the next play, which is the first at a later
    time, of any track. Replayed events count once.
    """
    starts = (
        listens.select("user_id", "track_id", listen_timestamp(F.col("listen_time")).alias("ts"))
        .where("user_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy("user_id", "ts")
        .agg(F.collect_set("track_id").alias("tracks"))
    )
    later = F.lead("ts").over(Window.partitionBy("user_id").orderBy("ts"))
    gap = (F.unix_micros(later) - F.unix_micros("ts")) / F.lit(60_000_000)
    plays = starts.withColumn("gap", gap).select(F.explode("tracks").alias("track_id"), "gap")
    timed = plays.join(track_lengths(songs).where("minutes > 0"), "track_id")
    return (
        timed.groupBy("track_id")
        .agg(
            F.count(F.lit(1)).alias("n_plays"),
            F.count(F.when(F.col("gap") < F.col("minutes"), 1)).alias("n_skipped"),
            F.sum(F.least("gap", "minutes")).alias("heard_minutes"),
            F.first("minutes").alias("minutes"),
        )
        .withColumn("heard_share", F.col("heard_minutes") / (F.col("n_plays") * F.col("minutes")))
        .drop("minutes")
    )
