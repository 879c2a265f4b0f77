"""Data-quality checks over the raw tables: repeats, orphans, unknown listeners, lateness, casts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodata.functions import (
    boolean_value,
    decimal_value,
    integer_value,
    listen_date,
    listen_timestamp,
    strip_blanks,
    utc_date,
)

LISTEN_EVENT_COLUMNS = ("user_id", "track_id", "listen_time", "source_file", "landed_at")

# Intended types of the catalogue columns that land as text.
SONGS_INTEGER_COLUMNS = ("popularity", "key", "mode")
SONGS_DECIMAL_COLUMNS = (
    "duration_ms",
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "liveness",
    "valence",
)
SONGS_BOOLEAN_COLUMNS = ("explicit",)

# Plausible listener ages and name length.
MIN_AGE, MAX_AGE = 10, 110
MAX_NAME_LENGTH = 200


def duplicate_listen_events(listens: DataFrame) -> DataFrame:
    """Play events that occur two or more times, identical in every column (NULLs equal)."""
    return (
        listens.groupBy(*LISTEN_EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def orphan_track_listens(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Listened track ids that match no listing, and whether trimming or case folding would fix them."""
    catalogue = songs.select("track_id").distinct()
    counts = listens.groupBy("track_id").agg(F.count(F.lit(1)).alias("n_plays"))
    orphans = counts.join(catalogue, "track_id", "left_anti")
    trimmed_ids = catalogue.select(F.col("track_id").alias("trim_key"), F.lit(True).alias("by_trim"))
    folded_ids = catalogue.select(
        F.lower(strip_blanks(F.col("track_id"))).alias("fold_key"), F.lit(True).alias("by_case")
    ).distinct()
    classified = (
        orphans.withColumn("trim_key", strip_blanks(F.col("track_id")))
        .withColumn("fold_key", F.lower(F.col("trim_key")))
        .join(trimmed_ids, "trim_key", "left")
        .join(folded_ids, "fold_key", "left")
    )
    match = (
        F.when(F.col("track_id").isNull(), "null")
        .when(F.col("by_trim"), "trim")
        .when(F.col("by_case"), "case")
        .otherwise("none")
    )
    return classified.select("track_id", "n_plays", match.alias("match"))


def unknown_listener_plays(listens: DataFrame, users: DataFrame) -> DataFrame:
    """Per listen date: plays, plays with a NULL listener and plays by ids absent from users."""
    known = users.select("user_id").distinct().withColumn("known", F.lit(True))
    # Counted per listener first, as the plays without a listener would all meet in one task of the join.
    counts = listens.groupBy("user_id", listen_date(F.col("listen_time")).alias("date")).agg(F.count(F.lit(1)).alias("n"))

    def plays(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0))

    return counts.join(known, "user_id", "left").groupBy("date").agg(
        F.sum("n").alias("n_plays"),
        plays(F.col("user_id").isNull()).alias("n_null_user"),
        plays(F.col("user_id").isNotNull() & F.col("known").isNull()).alias("n_unknown_user"),
    )


def late_listen_arrivals(listens: DataFrame) -> DataFrame:
    """How many days after the play its landing file arrived: rows and listeners per lag."""
    lag = F.datediff(utc_date(F.col("landed_at")), listen_date(F.col("listen_time")))
    return (
        listens.select(lag.cast("int").alias("lag_days"), "user_id")
        .groupBy("lag_days")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"))
    )


def source_file_stats(listens: DataFrame) -> DataFrame:
    """Per landed listens file: rows, unreadable times, span of listen dates and listeners."""
    dated = listens.select(
        "source_file", "landed_at", "user_id", listen_date(F.col("listen_time")).alias("date")
    )
    return dated.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("date").isNull(), 1)).alias("n_bad_time"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count_distinct("user_id").alias("n_users"),
    )


def invalid_user_values(users: DataFrame) -> DataFrame:
    """Listener rows failing a plausibility rule, with the first failing rule as reason."""
    name = F.col("user_name")
    reason = (
        F.when(
            F.col("user_age").isNotNull()
            & ((F.col("user_age") < MIN_AGE) | (F.col("user_age") > MAX_AGE)),
            "age",
        )
        .when(name.isNull() | (strip_blanks(name) == ""), "name_blank")
        .when(F.char_length(name) > MAX_NAME_LENGTH, "name_long")
        .when(F.col("created_at") > utc_date(F.col("landed_at")), "signup_future")
    )
    return (
        users.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("user_id", "user_name", "user_age", "created_at", "source_file", "reason")
    )


def valid_users(users: DataFrame) -> DataFrame:
    """Listener rows that pass every plausibility rule of ``invalid_user_values``."""
    name = F.col("user_name")
    ok = (
        (F.col("user_age").isNull() | F.col("user_age").between(MIN_AGE, MAX_AGE))
        & name.isNotNull()
        & (strip_blanks(name) != "")
        & (F.char_length(name) <= MAX_NAME_LENGTH)
        & (F.col("created_at").isNull() | (F.col("created_at") <= utc_date(F.col("landed_at"))))
    )
    return users.where(ok)


def typed_value(df: DataFrame, column: str):
    """The column's value converted to its intended type, NULL when it does not convert."""
    c = F.col(column)
    if column in SONGS_INTEGER_COLUMNS:
        return integer_value(c)
    if column in SONGS_BOOLEAN_COLUMNS:
        return boolean_value(c)
    if dict(df.dtypes).get(column) == "string":
        return decimal_value(c)
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c.cast("double"))


def songs_cast_failures(songs: DataFrame) -> DataFrame:
    """Per catalogue text column: non-NULL values, and how many fail conversion to the intended type.

    One global aggregate computes every column's counts in a single scan; ``stack``
    then turns the one result row into a row per column.
    """
    columns = SONGS_INTEGER_COLUMNS + SONGS_DECIMAL_COLUMNS + SONGS_BOOLEAN_COLUMNS
    aggs = []
    for c in columns:
        aggs.append(F.count(c).alias(f"{c}__n"))
        aggs.append(F.count(F.when(F.col(c).isNotNull() & typed_value(songs, c).isNull(), 1)).alias(f"{c}__f"))
    wide = songs.agg(*aggs)
    stack_args = ", ".join(f"'{c}', `{c}__n`, `{c}__f`" for c in columns)
    return wide.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, n_values, n_failed)"
    )


def typed_songs(songs: DataFrame) -> DataFrame:
    """The catalogue with its text columns converted to their intended types; failures become NULL."""
    columns = SONGS_INTEGER_COLUMNS + SONGS_DECIMAL_COLUMNS + SONGS_BOOLEAN_COLUMNS
    return songs.withColumns({c: typed_value(songs, c) for c in columns if c in songs.columns})


def typed_listens(listens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw listens into typed play events and quarantined rows with unreadable times.

    Returns ``(typed, quarantine)``. Typed rows carry ``listen_ts`` (UTC instant);
    quarantined rows keep the raw ``listen_time`` text and a ``reason``.
    """
    parsed = listens.withColumn("listen_ts", listen_timestamp(F.col("listen_time")))
    typed = parsed.where(F.col("listen_ts").isNotNull()).select(
        "user_id", "track_id", "listen_ts", "source_file", "landed_at"
    )
    reason = F.when(F.col("listen_time").isNull(), "null_time").otherwise("unreadable_time")
    quarantine = parsed.where(F.col("listen_ts").isNull()).select(
        "user_id", "track_id", "listen_time", "source_file", "landed_at", reason.alias("reason")
    )
    return typed, quarantine
