"""Top-k per group, and the two ranked reports built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from melodata.operators.kpis import KPI_COLUMNS, track_daily_counts

TOP_SONGS_K = 3
TOP_GENRES_K = 5


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows numbered 1.. within each group by ``order_by``, keeping numbers up to k.

    ``row_number`` followed by a literal cutoff is planned as ``WindowGroupLimit``:
    each task keeps only k rows per group before the shuffle, so even a group that
    holds a third of all rows sends at most k rows per task across the network.
    The order must be total (end with a unique tie-break) for the result to be
    deterministic.
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= F.lit(k)
    )


def numbered(ids: DataFrame, folder: str) -> DataFrame:
    """Distinct ids of a one-column table, numbered from 0 in their order; only the sizes of partitions are summed up in one place."""
    name, spark = ids.columns[0], ids.sparkSession
    # Written first, because the places depend on how the rows were dealt out.
    ids.distinct().orderBy(name).withColumn("place", F.monotonically_increasing_id()).write.parquet(folder)
    placed = spark.read.parquet(folder).select(name, F.shiftright("place", 33).alias("part"), F.col("place").bitwiseAND(F.lit((1 << 33) - 1)).alias("row"))
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy("part").count().select("part", F.coalesce(before, F.lit(0)).alias("start"))
    return placed.join(F.broadcast(starts), "part").select(name, (F.col("start") + F.col("row")).cast("int").alias("number"))


def top_songs(plays: DataFrame, k: int = TOP_SONGS_K) -> DataFrame:
    """Report 2: the k most played tracks per date and genre, ties to the smaller track_id."""
    counts = track_daily_counts(plays)
    ranked = top_k_per_group(
        counts, ["date", "genre"], [F.desc("listen_count"), F.asc("track_id")], k
    )
    return ranked.select("date", "genre", "track_id", "listen_count", "rank")


def sort_top_songs(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_first("date"), F.asc_nulls_first("genre"), "rank")


def top_genres(kpis: DataFrame, k: int = TOP_GENRES_K) -> DataFrame:
    """Report 3: the k most played genres per date with their KPIs, ties by genre in binary order."""
    ranked = top_k_per_group(kpis, ["date"], [F.desc("listen_count"), F.asc("genre")], k)
    return ranked.select(*KPI_COLUMNS, "rank")


def sort_top_genres(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_first("date"), "rank")
