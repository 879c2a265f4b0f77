"""Daily genre measures (report 1) and the tables derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from melodata.functions import ms_to_minutes, week_start
from melodata.operators.plays import with_duration

KPI_COLUMNS = (
    "date",
    "genre",
    "listen_count",
    "unique_listeners",
    "total_listening_time",
    "avg_listening_time_per_user",
)


def listen_count() -> Column:
    """Plays, repeats counted."""
    return F.count(F.lit(1)).alias("listen_count")


def unique_listeners() -> Column:
    """Distinct non-NULL listeners, counted exactly."""
    return F.count_distinct("user_id").alias("unique_listeners")


def total_listening_time() -> Column:
    """Sum of track minutes over plays with a usable length, NULL if none.

    Milliseconds are summed and divided once: whole numbers add exactly in any order.
    """
    return ms_to_minutes(F.sum("ms")).alias("total_listening_time")


def avg_listening_time_per_user() -> Column:
    """Mean track minutes per play (not per listener), ignoring unusable lengths."""
    return ms_to_minutes(F.try_divide(F.sum("ms"), F.count("ms"))).alias(
        "avg_listening_time_per_user"
    )


def genre_kpis(plays: DataFrame) -> DataFrame:
    """Report 1: plays, listeners, total and mean minutes per (date, genre); a NULL date is a group."""
    return (
        with_duration(plays)
        .groupBy("date", "genre")
        .agg(
            listen_count(),
            unique_listeners(),
            total_listening_time(),
            avg_listening_time_per_user(),
        )
        .select(*KPI_COLUMNS)
    )


def track_daily_counts(plays: DataFrame) -> DataFrame:
    """Plays per (date, genre, track_id): the full table under the top-songs report."""
    return plays.groupBy("date", "genre", "track_id").agg(listen_count())


def genre_share_of_day(kpis: DataFrame) -> DataFrame:
    """Each genre's share of its date's plays; shares of a date add to 1."""
    day_total = F.sum("listen_count").over(Window.partitionBy("date"))
    return kpis.select(
        "date", "genre", "listen_count", (F.col("listen_count") / day_total).alias("share")
    )


def genre_day_over_day(kpis: DataFrame) -> DataFrame:
    """Change of each genre's plays against the previous calendar day (0 when absent then)."""
    history = Window.partitionBy("genre").orderBy("date")
    follows = F.lag("date").over(history) == F.date_sub("date", 1)
    joined = kpis.where(F.col("date").isNotNull()).select(
        "date", "genre", "listen_count", F.when(follows, F.lag("listen_count").over(history)).otherwise(0).alias("prev_count")
    )
    change = F.col("listen_count") - F.col("prev_count")
    return joined.select(
        "date",
        "genre",
        "listen_count",
        "prev_count",
        change.alias("change"),
        F.when(F.col("prev_count") != 0, change / F.col("prev_count")).alias("pct_change"),
    )


def genre_rolling_7day(plays: DataFrame, days: int = 7) -> DataFrame:
    """Trailing seven-day plays and distinct listeners per genre, for each (date, genre) with plays.

    Plays are read once, as counts by genre, listener and day. Each count is added to the windows that end on that day and up
    to six days later. A listener needs no distinct count: the latest active day before a window's end stands for
    the listener there, so a day counts until the day before the listener's next one.
    """
    active = plays.where(F.col("date").isNotNull()).groupBy("genre", "user_id", "date").agg(F.count(F.lit(1)).alias("n"))
    next_day = F.lead("date").over(Window.partitionBy("genre", "user_id").orderBy("date"))
    ends = F.explode(F.sequence(F.col("date"), F.date_add("date", days - 1))).alias("end")
    credited = active.withColumn("next_day", next_day).select("*", ends)
    latest = F.col("user_id").isNotNull() & (F.col("next_day").isNull() | (F.col("end") < F.col("next_day")))
    return (
        credited.groupBy(F.col("end").alias("date"), "genre")
        .agg(
            F.sum("n").alias("plays_7d"),
            F.count_if(latest).alias("listeners_7d"),
            F.max(F.col("date") == F.col("end")).alias("has_plays"),
        )
        .where("has_plays")
        .drop("has_plays")
    )


def genre_kpis_rollup(plays: DataFrame) -> DataFrame:
    """KPIs per (week, genre), per genre over all dates and as a grand total.

    ``rollup`` computes every level from the plays themselves, so distinct listeners
    at a higher level are exact rather than a sum of lower levels.
    """
    dated = with_duration(plays.where(F.col("date").isNotNull())).withColumn(
        "week", week_start(F.col("date"))
    )
    rolled = dated.rollup("genre", "week").agg(
        F.grouping_id().alias("gid"),
        listen_count(),
        unique_listeners(),
        total_listening_time(),
    )
    level = (
        F.when(F.col("gid") == 0, "week").when(F.col("gid") == 1, "genre").otherwise("total")
    )
    return rolled.select(
        level.alias("level"),
        "week",
        "genre",
        "listen_count",
        "unique_listeners",
        "total_listening_time",
    )
