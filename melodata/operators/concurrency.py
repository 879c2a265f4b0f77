"""How many plays run at the same moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from melodata.functions import listen_timestamp
from melodata.operators.charts import track_lengths

DAY_MS = 86_400_000
DAY_US = DAY_MS * 1000
# Each date is swept in parts of this length.
PART_US = 600_000_000


def peak_concurrent_plays(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """The most plays that run at one moment of each date, when that first happens, and how many start on the date.

    A play runs for its track's length, to the nearest millisecond, its end excluded. Plays without a readable time or
    a length of up to a day are left out. Every row is a play, repeats included.

    Starts and ends are summed by instant before anything is ordered. The sweep over a date is cut into parts of ten
    minutes, each of which begins with the plays that the parts before it left running.
    """
    # Lengths of years would not fit in a long.
    length = F.when(F.col("minutes") < 2 * 1440, F.round(F.col("minutes") * 60_000).cast("bigint"))
    lengths = track_lengths(songs).select("track_id", length.alias("ms")).where(F.col("ms").between(1, DAY_MS))
    plays = listens.select("track_id", F.unix_micros(listen_timestamp(F.col("listen_time"))).alias("start"))
    start, end = F.col("start"), F.col("start") + F.col("ms") * 1000
    midnight = (F.floor(start / F.lit(DAY_US)) + 1) * DAY_US

    def change(at: Column, by: int, started: int = 0) -> Column:
        return F.struct(at.alias("at"), F.lit(by).alias("by"), F.lit(started).alias("started"))

    # Each date is counted from zero: a play over midnight begins anew there.
    begins, ends = change(start, 1, started=1), change(end, -1)
    changes = F.when(end < midnight, F.array(begins, ends)).when(end == midnight, F.array(begins)).otherwise(
        F.array(begins, change(midnight, 1), ends)
    )
    events = plays.where("start IS NOT NULL").join(lengths, "track_id").select(F.inline(changes))
    instants = events.groupBy(
        F.floor(F.col("at") / F.lit(DAY_US)).alias("day"), F.floor(F.col("at") / F.lit(PART_US)).alias("part"), "at"
    ).agg(F.sum("by").alias("by"), F.sum("started").alias("started"))
    earlier = Window.partitionBy("day").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = instants.groupBy("day", "part").agg(F.sum("by").alias("by"))
    left = parts.select("day", "part", F.coalesce(F.sum("by").over(earlier), F.lit(0)).alias("left"))
    running = F.col("left") + F.sum("by").over(Window.partitionBy("day", "part").orderBy("at"))
    counted = instants.join(left, ["day", "part"]).select("day", "at", "started", running.alias("running"))
    peaks = counted.groupBy("day").agg(F.sum("started").alias("n_started"), F.max(F.struct("running", (-F.col("at")).alias("before"))).alias("peak"))
    return peaks.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("date"),
        "n_started",
        F.col("peak.running").alias("peak_plays"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
    )
