"""Streaming event-time jobs over the listens landing folder: hourly counts and replay removal."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from melodata.functions import clean_genre, listen_timestamp
from melodata.streaming.refresh import LISTENS_SCHEMA, listens_stream

EVENT_KEY = ("user_id", "track_id", "listen_time")


def hourly_genre_counts(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays per one-hour event-time window and genre; works on a stream or a batch."""
    catalogue = songs.select("track_id", clean_genre(F.col("track_genre")).alias("genre"))
    timed = (
        events.select("track_id", listen_timestamp(F.col("listen_time")).alias("ts"))
        .where(F.col("ts").isNotNull())
        .join(catalogue, "track_id")
    )
    return timed.groupBy(F.window("ts", "1 hour").alias("w"), "genre").agg(
        F.count(F.lit(1)).alias("listen_count")
    )


def start_hourly_plays_stream(
    spark: SparkSession,
    landing_dir: str,
    songs: DataFrame,
    output_path: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Continuously count plays per hour window and genre as listens files land.

    The window counts live in the stream's state store, checkpointed with the
    source offsets, so a restart resumes without loss or double counting. There is
    no watermark, so late plays are never dropped; the full table is rewritten
    after each batch (it holds one row per hour and genre, small by construction).
    """
    counts = hourly_genre_counts(listens_stream(spark, landing_dir, files_per_batch), songs)

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.select(F.col("w.start").alias("window_start"), "genre", "listen_count").write.mode(
            "overwrite"
        ).parquet(output_path)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_hourly_counts(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.schema("window_start timestamp, genre string, listen_count bigint").parquet(
        output_path
    )


def event_partials(rows: DataFrame) -> DataFrame:
    """Per event key within one batch: earliest landing, its source file and copies."""
    return rows.groupBy(*EVENT_KEY).agg(
        F.min(F.struct("landed_at", "source_file")).alias("first"),
        F.count(F.lit(1)).alias("n_copies"),
    )


def start_dedup_stream(
    spark: SparkSession,
    landing_dir: str,
    output_root: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Stage per-batch event summaries as listens files land, keyed by batch id.

    A replayed batch overwrites its own partition, so each event's copies are
    counted once however often a batch is retried or the stream restarted.
    """
    partials_path = posixpath.join(output_root, "event_partials")

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            event_partials(batch)
            .withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(partials_path)
        )

    return (
        listens_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def deduplicated_events(spark: SparkSession, output_root: str) -> DataFrame:
    """One row per event: first landing time, its source file and the number of copies."""
    partials = spark.read.parquet(posixpath.join(output_root, "event_partials"))
    return merge_partials(partials)


def merge_partials(partials: DataFrame) -> DataFrame:
    merged = partials.groupBy(*EVENT_KEY).agg(
        F.min("first").alias("first"), F.sum("n_copies").alias("n_copies")
    )
    return merged.select(
        *EVENT_KEY,
        F.col("first.landed_at").alias("first_landed_at"),
        F.col("first.source_file").alias("source_file"),
        "n_copies",
    )


def dedup_listens(listens: DataFrame) -> DataFrame:
    """The same result over a static listens table."""
    return merge_partials(event_partials(listens))


__all__ = [
    "LISTENS_SCHEMA",
    "dedup_listens",
    "deduplicated_events",
    "hourly_genre_counts",
    "read_hourly_counts",
    "start_dedup_stream",
    "start_hourly_plays_stream",
]
