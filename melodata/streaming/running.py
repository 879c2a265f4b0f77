"""Figures kept current as play files land, without reading earlier plays again.

Each batch of files adds a small delta: the plays per track, or the listeners of a day as bitmaps with one bit
per listener. Sums and unions of deltas are exact in any order, so late files and restarts change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from melodata.functions import normalize_country
from melodata.operators.kpis import track_daily_counts
from melodata.operators.listeners import dated_listens
from melodata.operators.plays import build_plays
from melodata.operators.profiles import latest_user_profiles
from melodata.operators.ranking import TOP_SONGS_K, top_k_per_group
from melodata.sinks.deltas import compact, read_deltas, write_delta
from melodata.streaming.refresh import listens_stream

TRACK_COUNTS = "date date, genre string, track_id string, listen_count bigint"
LISTENER_BITS = "date date, country string, bucket bigint, bits binary"
ACTIVE_SPANS = {"active_1d": 1, "active_7d": 7, "active_28d": 28}


def keep_current(
    spark: SparkSession,
    landing_dir: str,
    path: str,
    checkpoint_dir: str,
    delta: Callable[[DataFrame], DataFrame],
    files_per_batch: int = 100,
) -> StreamingQuery:
    """Add the ``delta`` of every listens file that has landed since the last run, then stop; returns the query."""
    return (
        listens_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(lambda batch, batch_id: write_delta(delta(batch), path, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def track_counts(songs: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Plays of a batch by date, genre and track."""
    return lambda listens: track_daily_counts(build_plays(listens, songs))


def add_track_counts(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("date", "genre", "track_id").agg(F.sum("listen_count").alias("listen_count"))


def top_songs(spark: SparkSession, path: str, k: int = TOP_SONGS_K) -> DataFrame:
    """The most played tracks per date and genre as of the last batch."""
    counts = add_track_counts(read_deltas(spark, path, TRACK_COUNTS))
    order = [F.desc("listen_count"), F.asc("track_id")]
    return top_k_per_group(counts, ["date", "genre"], order, k).select("date", "genre", "track_id", "listen_count", "rank")


def compact_track_counts(spark: SparkSession, path: str) -> None:
    """Replace the deltas by one table, to keep reading fast after many batches."""
    compact(spark, path, TRACK_COUNTS, add_track_counts)


def listener_bits(users: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Listeners of a batch by date and country, one bit each.

    A listener's country is that of the latest profile when the plays land.
    """
    countries = latest_user_profiles(users).select("user_id", normalize_country(F.col("user_country")).alias("country"))
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("bits")
    return lambda listens: (
        dated_listens(listens)
        .select("date", "user_id")
        .distinct()
        .join(countries, "user_id", "left")
        .groupBy("date", "country", F.bitmap_bucket_number("user_id").alias("bucket"))
        .agg(bits)
    )


def add_listener_bits(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("date", "country", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def active_listeners(spark: SparkSession, path: str) -> DataFrame:
    """Listeners active on each date and in the 7 and 28 days that end with it, by country.

    Each day's bitmap joins those of the days in whose span it lies; what is shuffled grows with the number of listeners
    and days, not with the plays.
    """
    days = add_listener_bits(read_deltas(spark, path, LISTENER_BITS))
    last = days.agg(F.max("date")).first()[0]
    longest = max(ACTIVE_SPANS.values())
    ends = F.sequence(F.col("date"), F.least(F.date_add("date", longest - 1), F.lit(last).cast("date")))
    spans = days.select("country", "bucket", "bits", F.col("date").alias("day"), F.explode(ends).alias("date"))
    within = (
        F.bitmap_count(F.bitmap_or_agg(F.when(F.datediff("date", "day") < n, F.col("bits")))).alias(name)
        for name, n in ACTIVE_SPANS.items()
    )
    counted = spans.groupBy("date", "country", "bucket").agg(*within)
    return counted.groupBy("date", "country").agg(*(F.sum(name).alias(name) for name in ACTIVE_SPANS))


def compact_listener_bits(spark: SparkSession, path: str) -> None:
    """Replace the deltas by one table, to keep reading fast after many batches."""
    compact(spark, path, LISTENER_BITS, add_listener_bits)
