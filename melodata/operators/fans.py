"""What artists earn from plays, and what each listener played most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from melodata.functions import artist_names, clean_genre, listen_timestamp, utc_date
from melodata.operators.charts import track_lengths


def _track_plays(listens: DataFrame, *keys: Column) -> DataFrame:
    """Plays ``n`` by listener, track and ``keys``; replayed events count once."""
    plays = listens.select("user_id", "track_id", listen_timestamp(F.col("listen_time")).alias("ts"))
    distinct = plays.where("user_id IS NOT NULL AND track_id IS NOT NULL AND ts IS NOT NULL").distinct()
    return distinct.groupBy("user_id", "track_id", *keys).agg(F.count(F.lit(1)).alias("n"))


def _credits(songs: DataFrame) -> DataFrame:
    """(track_id, artist) of every distinct artist on any of a track's listings."""
    return songs.select("track_id", F.explode(artist_names(F.col("artists"))).alias("artist")).distinct()


def artist_payout_shares(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Each artist's monthly share of a royalty pool, once by plays and once by listeners.

    By plays, every play is worth the same. By listeners, every listener is, whose worth is split over the plays. A play's
    worth is split evenly among its track's artists. Plays that credit nobody are left out, so each share adds to 1
    per month. Plays are added up by listener and track before they meet the artists.
    """
    month = F.trunc(utc_date(F.col("ts")), "month").alias("month")
    credited = _credits(songs).groupBy("track_id").agg(F.collect_set("artist").alias("artists"))
    plays = _track_plays(listens, month).join(credited, "track_id")
    of_listener = plays.groupBy("month", "user_id").agg(F.sum("n").alias("own"))
    of_month = of_listener.groupBy("month").agg(F.sum("own").alias("plays"), F.count(F.lit(1)).alias("listeners"))
    worth = plays.join(of_listener, ["month", "user_id"]).select(
        "month", "n", (F.col("n") / F.size("artists")).alias("by_play"), (F.col("n") / F.size("artists") / F.col("own")).alias("by_listener"),
        F.explode("artists").alias("artist"),
    )
    sums = worth.groupBy("month", "artist").agg(
        F.sum("n").alias("n_plays"), F.sum("by_play").alias("by_play"), F.sum("by_listener").alias("by_listener")
    )
    return sums.join(F.broadcast(of_month), "month").select(
        "month",
        "artist",
        "n_plays",
        (F.col("by_play") / F.col("plays")).alias("play_share"),
        (F.col("by_listener") / F.col("listeners")).alias("listener_share"),
    )


def _favourite(plays: DataFrame, what: str) -> DataFrame:
    """(user_id, top_<what>, top_n) with most plays, ties to the smallest name."""
    best = plays.groupBy("user_id").agg(F.min(F.struct((-F.col("n")).alias("less"), F.col(what))).alias("best"))
    return best.select("user_id", F.col(f"best.{what}").alias(f"top_{what}"), (-F.col("best.less")).alias("top_n"))


def listener_recap(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """For every listener: plays, tracks, minutes, favourite track, genre and artist, and the place among that artist's fans.

    Only plays of catalogue tracks with a readable time count. A play counts once for each genre and artist of its track.
    Fans are ranked through the number of listeners with each number of plays, so an artist whom everybody
    hears is not one task's work.
    """
    lengths = track_lengths(songs)
    plays = _track_plays(listens).join(lengths, "track_id")
    totals = plays.groupBy("user_id").agg(
        F.sum("n").alias("n_plays"), F.count(F.lit(1)).alias("n_tracks"), F.sum(F.col("n") * F.col("minutes")).alias("minutes")
    )
    genres = songs.select("track_id", clean_genre(F.col("track_genre")).alias("genre")).distinct()
    by_genre = plays.join(genres, "track_id").groupBy("user_id", "genre").agg(F.sum("n").alias("n"))
    by_artist = plays.join(_credits(songs), "track_id").groupBy("user_id", "artist").agg(F.sum("n").alias("n"))

    counts = by_artist.groupBy("artist", "n").agg(F.count(F.lit(1)).alias("fans"))
    more = Window.partitionBy("artist").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    places = counts.select(
        F.col("artist").alias("top_artist"),
        F.col("n").alias("top_n"),
        (1 + F.coalesce(F.sum("fans").over(more), F.lit(0))).alias("fan_rank"),
        F.sum("fans").over(Window.partitionBy("artist")).alias("n_fans"),
    )
    artists = _favourite(by_artist, "artist").join(places, ["top_artist", "top_n"]).drop("top_n")
    return (
        totals.join(_favourite(plays.withColumnRenamed("track_id", "track"), "track").drop("top_n"), "user_id")
        .join(_favourite(by_genre, "genre").drop("top_n"), "user_id")
        .join(artists, "user_id", "left")
        .select("user_id", "n_plays", "n_tracks", "minutes", "top_track", "top_genre", "top_artist", "fan_rank", "n_fans")
    )
