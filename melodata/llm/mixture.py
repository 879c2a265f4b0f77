"""Mixing sources to target weights: each document is repeated a Poisson number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from melodata.llm.joins import HOT_SHARE, saved

# Sources weigh in by this power of their size: 1 keeps the sizes, 0 makes all sources equal.
FLATTEN = 0.5
SEED = 20240
# Means above this are drawn as a sum of equal parts, so that the table of probabilities stays short.
LARGEST_MEAN = 16


def poisson_table(mean: Column) -> Column:
    """Probabilities of at most 0, 1, 2, ... events, as far as a double tells them from 1."""
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("upto"), F.array(F.exp(-mean)).alias("table"))
    steps = F.sequence(F.lit(1), F.lit(LARGEST_MEAN * 6))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        upto = state["upto"] + p
        return F.struct(p.alias("p"), upto.alias("upto"), F.concat(state["table"], F.array(upto)).alias("table"))

    return F.aggregate(steps, start, add, lambda state: state["table"])


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """(source, documents, rate): how often a document of each source is repeated on average.

    ``weights`` (source, weight) are target shares of the mixture, which is as large as ``docs`` on
    average; they need not sum to 1, and sources without a positive weight drop out. Without
    ``weights`` a source weighs its size to the power ``FLATTEN``. A NULL source counts as ''.
    """
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.count(F.lit(1)).alias("documents"))
    if weights is None:
        target = sizes.withColumn("weight", F.pow("documents", F.lit(FLATTEN)))
    else:
        wanted = weights.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.sum("weight").alias("weight"))
        target = sizes.join(wanted.where("weight > 0"), "source")
    target = saved(target, "weights")
    whole = target.agg(F.sum("weight").alias("weight")).first()["weight"]
    total = sizes.agg(F.sum("documents").alias("n")).first()["n"]
    share = F.col("weight") / F.lit(whole or 1.0)
    return target.select("source", "documents", (share * F.lit(total or 0) / F.col("documents")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = SEED) -> DataFrame:
    """``docs`` with each row repeated by a Poisson draw around its source's rate, in random order.

    Takes ``doc_id``, ``source`` and any other columns, which stay as they are, and adds ``copy`` (from 1) unless there
    is a column of that name already. The draw inverts
    the Poisson distribution at a number hashed from ``seed`` and ``doc_id``, so a run can be repeated,
    and rows with the same id are repeated alike. All rows of a source take part whatever its size.
    An empty table gives no rows.
    """
    rates = repetition_rates(docs, weights)
    parts = F.ceil(F.greatest(F.col("rate") / LARGEST_MEAN, F.lit(1.0))).cast("int")
    rates = saved(
        rates.withColumn("_parts", parts)
        .withColumn("_table", poisson_table(F.col("rate") / F.col("_parts")))
        .select(F.col("source").alias("_source"), "documents", "_parts", "_table"),
        "rates",
    )
    # At most HOT_SHARE sources can hold over one in HOT_SHARE documents. These are broadcast; the rest is joined.
    total = rates.agg(F.sum("documents").alias("n")).first()["n"] or 0
    large = rates.where(F.col("documents") * HOT_SHARE > total).drop("documents")
    small = rates.where(F.col("documents") * HOT_SHARE <= total).drop("documents")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    keyed = docs.select(row, "doc_id", F.coalesce("source", F.lit("")).alias("_source"))
    rare = keyed.join(F.broadcast(large.select("_source")), "_source", "left_anti").join(small, "_source")
    rated = keyed.join(F.broadcast(large), "_source").unionByName(rare)

    def draw(part: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", part), 11) * F.lit(2.0**-53)
        return F.size(F.filter("_table", lambda upto: upto < uniform))

    times = F.aggregate(F.sequence(F.lit(1), F.col("_parts")), F.lit(0), lambda n, part: n + draw(part))
    repeated = rated.withColumn("_times", times).where("_times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "copy")
    return repeated.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").select(
        *(F.col("row")[c].alias(c) for c in docs.columns), *([] if "copy" in docs.columns else ["copy"])
    )


def mixture_table(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root``, mixed so that large sources weigh in by the root of their size."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
