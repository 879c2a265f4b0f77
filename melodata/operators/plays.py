"""The plays table: every listen joined to its catalogue listings, with report genre and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodata.functions import clean_genre, duration_ms_value, listen_date

PLAYS_COLUMNS = ("user_id", "track_id", "genre", "date", "duration_ms")


class MissingColumnsError(ValueError):
    """A table lacks columns that a report cannot be computed without."""


def require_columns(df: DataFrame, table: str, columns: tuple[str, ...]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")


def build_plays(
    listens: DataFrame,
    songs: DataFrame,
    listen_columns: tuple[str, ...] = (),
    song_columns: tuple[str, ...] = (),
    with_ms: bool = False,
) -> DataFrame:
    """One row per pair of a listen and a songs row with exactly the same track_id.

    Listens with a NULL or unknown track drop out; a track listed n times yields n
    rows per play; user ids are kept as given. ``genre`` is the cleaned label,
    ``date`` the UTC listen date (NULL when the time is unreadable, the row stays),
    ``duration_ms`` the catalogue text unchanged. ``listen_columns`` and
    ``song_columns`` carry further columns of either side through the join;
    ``with_ms`` adds ``ms``, the track length in milliseconds (NULL when the text is
    not a number).

    Genre and length depend only on the catalogue row, so they are computed on the
    catalogue side before the join: their cost grows with the catalogue, not with
    the plays. The catalogue is the small side: Spark broadcasts it when its
    estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise
    plans a sort-merge join whose skewed partitions (a chart-topping track)
    adaptive execution splits.
    """
    require_columns(listens, "listens", ("user_id", "track_id", "listen_time"))
    require_columns(songs, "songs", ("track_id", "track_genre", "duration_ms"))
    catalogue = songs.select(
        "track_id",
        clean_genre(F.col("track_genre")).alias("genre"),
        F.col("duration_ms").cast("string").alias("duration_ms"),
        *([duration_ms_value(F.col("duration_ms")).alias("ms")] if with_ms else []),
        *song_columns,
    )
    events = listens.select("user_id", "track_id", "listen_time", *listen_columns)
    return events.join(catalogue, "track_id", "inner").select(
        F.col("user_id").cast("bigint").alias("user_id"),
        "track_id",
        "genre",
        listen_date(F.col("listen_time")).alias("date"),
        "duration_ms",
        *(["ms"] if with_ms else []),
        *listen_columns,
        *song_columns,
    )


def with_duration(plays: DataFrame) -> DataFrame:
    """Plays with ``ms``, the track length in milliseconds, NULL when the text is not a number."""
    if "ms" in plays.columns:
        return plays
    return plays.withColumn("ms", duration_ms_value(F.col("duration_ms")))
