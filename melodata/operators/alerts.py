"""Days on which a genre's plays stray far from its recent normal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTORY_DAYS = 28
MOST_SPREADS = 4


def _median(values: Column) -> Column:
    """Median of a full history, whose number of days is even."""
    ordered = F.array_sort(values)
    return (F.get(ordered, HISTORY_DAYS // 2 - 1) + F.get(ordered, HISTORY_DAYS // 2)) / 2


def genre_play_alerts(kpis: DataFrame) -> DataFrame:
    """Dates on which a genre's plays differ from the median of the 28 dates before by over four times their spread.

    The spread is the median distance of these 28 values from their median, one play at least. Dates without plays count as
    0 and are judged too, up to the last date of any genre. A genre is judged from its 29th date on. Pass the published
    report, as it is read twice.
    """
    known = kpis.where("date IS NOT NULL").select("date", "genre", "listen_count")
    last = known.agg(F.max("date")).first()[0]
    days = known.groupBy("genre").agg(F.min("date").alias("first")).select(
        "genre", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("date")
    )
    daily = known.select("genre", "date", F.col("listen_count").alias("n")).union(days.select("genre", "date", F.lit(0).cast("bigint")))
    before = Window.partitionBy("genre").orderBy("date").rowsBetween(-HISTORY_DAYS, -1)
    judged = (
        daily.groupBy("genre", "date")
        .agg(F.sum("n").alias("listen_count"))
        .withColumn("history", F.collect_list("listen_count").over(before))
        .where(F.size("history") == HISTORY_DAYS)
        .withColumn("expected_count", _median(F.col("history")))
    )
    apart = F.transform("history", lambda n: F.abs(n - F.col("expected_count")))
    return (
        judged.withColumn("spread", F.greatest(_median(apart), F.lit(1.0)))
        .where(F.abs(F.col("listen_count") - F.col("expected_count")) > MOST_SPREADS * F.col("spread"))
        .select("date", "genre", "listen_count", "expected_count", "spread")
    )
