"""Which active listeners will stop playing, learned from what listeners did in earlier weeks."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodata.functions import listen_date
from melodata.operators.learning import FittedResult

# Length in days of the time in which a listener must have played, and of the time that is predicted.
PERIOD = 28
# Days before a date that say something about a listener on that date.
HISTORY = 3 * PERIOD
# Most earlier dates to learn from, a week apart. The last one lies a period before the cut-off.
LESSONS = 4
FEATURES = ("plays_7", "plays_28", "plays_before", "days_7", "days_28", "days_before", "since_last", "since_first")


def play_days(listens: DataFrame) -> DataFrame:
    """(user_id, date, plays) of every listener and date; rows without a listener or a readable time are left out."""
    days = listens.select("user_id", listen_date(F.col("listen_time")).alias("date")).where("user_id IS NOT NULL AND date IS NOT NULL")
    return days.groupBy("user_id", "date").agg(F.count(F.lit(1)).alias("plays"))


def listeners_on(days: DataFrame, dates: list[dt.date]) -> DataFrame:
    """For each of the ``dates``, the listeners active in the period before it, their habits until then and ``churned``.

    ``churned`` is true if the listener has no play in the period that starts with the date. It is the only column that
    plays on or after the date have a part in.
    """
    ago = F.datediff("as_of", "date")
    rows = days.withColumn("as_of", F.explode(F.array(*map(F.lit, dates)))).withColumn("ago", ago)

    def total(value, first: int, last: int):
        return F.log1p(F.coalesce(F.sum(F.when(F.col("ago").between(first, last), value)), F.lit(0)).cast("double"))

    before = F.when(F.col("ago") > 0, F.col("ago"))
    found = rows.where(F.col("ago").between(1 - PERIOD, HISTORY)).groupBy("user_id", "as_of").agg(
        total(F.col("plays"), 1, 7).alias("plays_7"),
        total(F.col("plays"), 1, PERIOD).alias("plays_28"),
        total(F.col("plays"), PERIOD + 1, HISTORY).alias("plays_before"),
        total(F.lit(1), 1, 7).alias("days_7"),
        total(F.lit(1), 1, PERIOD).alias("days_28"),
        total(F.lit(1), PERIOD + 1, HISTORY).alias("days_before"),
        F.min(before).cast("double").alias("since_last"),
        F.max(before).cast("double").alias("since_first"),
        (F.max(F.when(F.col("ago") <= 0, 1)).isNull()).alias("churned"),
    )
    return found.where(F.col("since_last") <= PERIOD)


def lesson_dates(days: DataFrame, cut_off: dt.date) -> list[dt.date]:
    """The dates to learn from. But for the last, they need a whole period of plays before them, or habits would look too short."""
    dates = [cut_off - dt.timedelta(days=PERIOD + 7 * k) for k in range(LESSONS)]
    first = days.agg(F.min("date")).first()[0]
    return dates[:1] + [d for d in dates[1:] if first is not None and d - dt.timedelta(days=PERIOD) >= first]


def churn_risk(days: DataFrame, cut_off: dt.date, model_dir: str) -> FittedResult:
    """The chance that each listener active before ``cut_off`` plays nothing in the four weeks from then on.

    ``days`` comes from ``play_days``; save it first, as it is read several times. The model learns from earlier dates whose
    following four weeks had ended by the cut-off, so nothing later has a part in the chances. Without a listener to learn from, every
    chance is 0.5 and no model is saved. The metrics compare the chances with what listeners did: ``auc``, the share of
    pairs of a churned and a remaining listener in the right order, and the mean chance beside the churned share.
    """
    past = days.where(F.col("date") < F.lit(cut_off))
    examples = listeners_on(past, lesson_dates(past, cut_off)).withColumn("label", F.col("churned").cast("double"))
    scored = listeners_on(days, [cut_off])
    path = posixpath.join(model_dir, "churn_risk")
    if examples.isEmpty():
        chances = scored.withColumn("churn_probability", F.lit(0.5))
    else:
        steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), LogisticRegression(regParam=0.001)]
        model = Pipeline(stages=steps).fit(examples)
        model.write().overwrite().save(path)
        chances = model.transform(scored).withColumn("churn_probability", vector_to_array("probability")[1])
    result = chances.select("user_id", "churn_probability", "churned")
    judged = result.withColumn("label", F.col("churned").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", numBins=0).evaluate(judged) if not judged.isEmpty() else None
    metrics = judged.agg(
        F.count(F.lit(1)).alias("n_listeners"),
        F.lit(auc).cast("double").alias("auc"),
        F.avg("churn_probability").alias("mean_probability"),
        F.avg("label").alias("churned_share"),
    )
    return FittedResult(result, metrics, path)
