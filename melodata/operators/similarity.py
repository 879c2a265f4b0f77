"""Tracks with similar listener sets: exact Jaccard top-k from the tracks that share listeners.

Two tracks are similar only if someone heard both, so the work follows the listeners: each track is sent the lists of
tracks that its listeners heard, and counts how often every other track stands in them. That grows with the tracks that
listeners have in common and not with the square of the catalogue.

A track travels as one number that holds its place in the order of ids and the size of its listener set, so the Jaccard index
follows from the counts without another join. Long lists are cut into blocks, and a track with many listeners counts
different other tracks in different tasks.
"""

from __future__ import annotations

import math
import posixpath

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from melodata.operators.ranking import numbered, top_k_per_group
from melodata.session import run_folder

SIMILAR_K = 10
# Most tracks in one block of a listener's list.
TRACKS_PER_BLOCK = 2048
# Listeners of a track for which one task counts the other tracks.
ROWS_PER_CELL = 100_000
# Listed tracks that a task counts.
TRACKS_PER_TASK = 4_000_000
# Listener-level track pairs formed at once before they are counted.
PAIRS_PER_CHUNK = 8_000_000


def listener_sets(listens: DataFrame) -> DataFrame:
    """Distinct (track_id, user_id) of listens rows where both are present."""
    return (
        listens.where(F.col("track_id").isNotNull() & F.col("user_id").isNotNull())
        .select("track_id", "user_id")
        .distinct()
    )


def cooccurrence_counts(
    left_user: np.ndarray,
    left_track: np.ndarray,
    right_user: np.ndarray,
    right_track: np.ndarray,
    n_users: int,
    n_left: int,
    n_right: int,
    pairs_per_chunk: int = PAIRS_PER_CHUNK,
) -> np.ndarray:
    """Dense (n_left, n_right) matrix of shared listeners between two sets of tracks.

    Inputs are (listener code, track code) entries of distinct pairs. Right entries
    are grouped per listener; each left entry meets the right entries of its
    listener, chunk by chunk, and the met (left, right) track pairs are counted.
    """
    order = np.argsort(right_user, kind="stable")
    right_track = right_track[order]
    degree = np.bincount(right_user, minlength=n_users)
    first = np.concatenate(([0], np.cumsum(degree)[:-1]))
    order = np.argsort(left_user, kind="stable")
    left_user, left_track = left_user[order], left_track[order]
    reps = degree[left_user]
    ends = np.cumsum(reps)
    counts = np.zeros(n_left * n_right, dtype=np.int64)
    start, done = 0, 0
    while start < len(reps):
        # One left entry meets at most n_right entries, so every chunk makes progress.
        stop = max(int(np.searchsorted(ends, done + pairs_per_chunk, side="right")), start + 1)
        r = reps[start:stop]
        total = int(r.sum())
        if total:
            rows = np.repeat(left_track[start:stop], r)
            offset = np.repeat(first[left_user[start:stop]] - (np.cumsum(r) - r), r)
            cols = right_track[offset + np.arange(total)]
            counts += np.bincount(rows * n_right + cols, minlength=n_left * n_right)
        done = int(ends[stop - 1])
        start = stop
    return counts.reshape(n_left, n_right)


def similar_tracks(
    listens: DataFrame,
    k: int = SIMILAR_K,
    tracks_per_block: int = TRACKS_PER_BLOCK,
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Per track, the k tracks whose listener sets have the highest Jaccard index.

    Only pairs sharing at least one listener qualify; ties go to the smaller other
    track id in binary order. Returns track_id, rank, other_track_id, similarity.
    The distinct (track, listener) table is written once, as several steps read it.
    """
    spark = listens.sparkSession
    folder = run_folder(spark, "similar_tracks")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(posixpath.join(folder, name))
        return spark.read.schema(df.schema).parquet(posixpath.join(folder, name))

    sets = written(listener_sets(listens), "sets")
    sizes = sets.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    ids = numbered(sets.select("track_id"), posixpath.join(folder, "ids"))
    tracks = written(
        ids.join(sizes, "track_id").select("track_id", F.shiftleft("n", 32).bitwiseOR(F.col("number").cast("long")).alias("track")), "tracks"
    )
    heard = written(sets.join(tracks, "track_id").select("user_id", "track"), "heard")

    place = F.row_number().over(Window.partitionBy("user_id").orderBy("track"))
    blocks = (
        heard.withColumn("block", F.floor((place - 1) / tracks_per_block))
        .groupBy("user_id", "block")
        .agg(F.collect_list("track").alias("others"))
    )
    listed = heard.groupBy("user_id").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(listed / TRACKS_PER_TASK))

    slices = F.ceil(F.shiftright("track", 32) / rows_per_cell)
    # Only the slices that a list has tracks for, so a list is never sent more often than it has tracks.
    filled = F.array_distinct(F.transform("others", lambda x: F.pmod(x, slices)))
    part = F.when(slices == 1, F.col("others")).otherwise(F.filter("others", lambda x: F.pmod(x, slices) == F.col("slice")))
    shared = (
        heard.join(blocks.drop("block"), "user_id")
        .withColumn("slice", F.explode(F.when(slices == 1, F.array(F.lit(0).cast("long"))).otherwise(filled)))
        .select("track", "slice", part.alias("others"))
        .repartition(tasks, "track", "slice")
        .select("track", "slice", F.explode("others").alias("other"))
        .where("track != other")
        .groupBy("track", "slice", "other")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    either = F.shiftright("track", 32) + F.shiftright("other", 32) - F.col("shared")
    candidates = shared.select(
        "track", "other", (F.col("shared").cast("double") / either.cast("double")).alias("similarity")
    )
    # Places follow the order of ids.
    order = [F.desc("similarity"), F.col("other").bitwiseAND(F.lit((1 << 32) - 1))]
    ranked = top_k_per_group(candidates, ["track"], order, k)
    others = tracks.select(F.col("track_id").alias("other_track_id"), F.col("track").alias("other"))
    return ranked.join(tracks, "track").join(others, "other").select("track_id", "rank", "other_track_id", "similarity")


# Brute-force statement of the same result for DuckDB over a table named listens:
# every pair of tracks sharing a listener, counted through the listener self-join.
SIMILAR_TRACKS_SQL = r"""
WITH s AS (
  SELECT DISTINCT track_id, user_id FROM listens
  WHERE track_id IS NOT NULL AND user_id IS NOT NULL
), n AS (
  SELECT track_id, count(*) AS n FROM s GROUP BY track_id
), shared AS (
  SELECT a.track_id AS t, b.track_id AS o, count(*) AS c
  FROM s a JOIN s b ON a.user_id = b.user_id AND a.track_id <> b.track_id
  GROUP BY 1, 2
), sim AS (
  SELECT shared.t, shared.o,
         CAST(shared.c AS DOUBLE) / CAST(na.n + nb.n - shared.c AS DOUBLE) AS similarity
  FROM shared JOIN n na ON na.track_id = shared.t JOIN n nb ON nb.track_id = shared.o
), ranked AS (
  SELECT t, o, similarity,
         row_number() OVER (PARTITION BY t ORDER BY similarity DESC, o ASC) AS rk
  FROM sim
)
SELECT t AS track_id, CAST(rk AS INTEGER) AS rank, o AS other_track_id, similarity
FROM ranked WHERE rk <= 10
"""
