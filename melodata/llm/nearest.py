"""Exact top-k search by inner product: histograms of all scores locate each k-th value, then a filter takes it.

Every query is scored against every vector. A first histogram over the whole range of scores tells
in which bin a query's k-th best score lies, the next one divides that bin, and so on until a bin
is one score wide. Only then are rows taken: those above the k-th score, and ties by smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from melodata.llm.joins import saved
from melodata.session import run_folder

SCALE = 1024
# Queries that are held in memory and sent to all tasks at once.
QUERY_BLOCK = 4096
BINS = 2048
_CHUNK = 1 << 21  # scores held at once
_LARGEST = 2.0**62


def to_matrix(vectors: list[np.ndarray], width: int | None = None) -> np.ndarray:
    """Vectors times ``SCALE``, rounded down, as one matrix; missing components count as 0, surplus ones not at all."""
    width = max(map(len, vectors), default=0) if width is None else width
    if any(len(v) != width for v in vectors):
        vectors = [np.pad(v[:width], (0, max(0, width - len(v)))) for v in vectors]
    rows = np.floor(np.array(vectors, np.float64).reshape(len(vectors), width) * SCALE)
    return np.clip(rows, -_LARGEST, _LARGEST)


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products as longs; doubles are used where they hold all sums exactly."""
    most = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(1, queries.shape[1])
    if most < 2**53:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


class QueryBlock:
    """A bounded number of queries, and for each the range of scores in which its k-th best lies."""

    def __init__(self, ids: np.ndarray, vectors: list[np.ndarray], k: int, longest: float):
        self.ids, self.k = ids, k
        self.matrix = to_matrix(vectors)
        reach = np.minimum(np.sqrt((self.matrix**2).sum(axis=1)) * longest + 1, _LARGEST)  # no product is larger
        self.low = -np.ceil(reach).astype(np.int64)
        self.width = np.ceil((reach - self.low + 1) / BINS).astype(np.int64)

    def scores(self, batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids and scores (queries x rows) of bounded parts of the batches, and which of them are candidates."""
        step = max(1, _CHUNK // len(self.ids))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.iloc[at : at + step]
                ids = part["vec_id"].to_numpy(np.int64)
                found = products(self.matrix, to_matrix(list(part["vector"]), self.matrix.shape[1]))
                yield ids, found, ids != self.ids[:, None]

    def histogram(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Counts by query and bin, from the highest bin down to that of the task's own k-th best score.

        The k-th best score of all rows can't lie below that of one task's rows, so these bins suffice.
        Scores beyond the range count in the bin above it.
        """
        total = np.zeros((len(self.ids), BINS + 1), np.int64)
        for _, found, valid in self.scores(batches):
            bins = np.minimum((found - self.low[:, None]) // self.width[:, None], BINS)
            use = valid & (bins >= 0)
            flat = (np.arange(len(self.ids))[:, None] * (BINS + 1) + bins)[use]
            total += np.bincount(flat, minlength=total.size).reshape(total.shape)
        above = np.cumsum(total[:, ::-1], axis=1)[:, ::-1] - total  # rows in higher bins
        query, slot = np.nonzero((total > 0) & (above < self.k))
        yield pd.DataFrame({"query": query.astype(np.int32), "bin": slot.astype(np.int32), "n": total[query, slot]})

    def best(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Candidates from each query's k-th best score on; of those that tie, each part gives its k smallest ids."""
        for ids, found, valid in self.scores(batches):
            query, row = np.nonzero(valid & (found >= self.low[:, None]))
            got = pd.DataFrame({"query": query.astype(np.int32), "vec_id": ids[row], "score": found[query, row]})
            yield got.sort_values(["query", "score", "vec_id"], ascending=[True, False, True]).groupby("query").head(self.k)


def search(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: query_id, rank (from 1), vec_id, score.

    Takes ``vec_id`` and ``embedding``; ``is_query`` tells which rows are queries. All rows but those with
    the query's own id are candidates. Components are multiplied by ``SCALE`` and rounded down. Ties go to
    the smaller id. Vectors that are NULL or hold NULL, infinite or undefined components, and rows without
    an id, take no part. A query row that is repeated is answered each time. Shorter vectors count as
    filled up with zeros. With fewer than ``k`` candidates all are returned, and an empty table gives no rows.

    The queries are taken in blocks of ``QUERY_BLOCK``, each of which reads the vectors anew, so
    nothing that grows with the table is held in memory.
    """
    spark = vectors.sparkSession
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
    rows = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + F.pow(F.abs(F.floor(x * SCALE)) + 1, F.lit(2.0)))
    longest = rows.agg(F.sqrt(F.max(norm)).alias("norm")).first()["norm"] or 0.0
    queries = usable.where(is_query).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    left, out = saved(queries, "queries").toLocalIterator(), run_folder(spark, "nearest")
    schema = "query_id long, rank int, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(out)
    while taken := list(islice(left, QUERY_BLOCK)):
        block = QueryBlock(np.array([q.vec_id for q in taken]), [np.array(q.vector, float) for q in taken], k, longest)
        _refine(rows, block)
        shared = spark.sparkContext.broadcast(block)
        found = rows.mapInPandas(lambda batches, b=shared: b.value.best(batches), "query int, vec_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = F.broadcast(spark.createDataFrame(list(enumerate(block.ids.tolist())), "query int, query_id long"))
        ranked.join(names, "query").select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(out)
        shared.destroy()
    return spark.read.schema(schema).parquet(out)


def _refine(rows: DataFrame, block: QueryBlock) -> None:
    """Narrow the range of each query to its k-th best score, one histogram of all scores after another."""
    context = rows.sparkSession.sparkContext
    wide = True
    while wide:
        shared = context.broadcast(block)
        counts = rows.mapInPandas(lambda batches, b=shared: b.value.histogram(batches), "query int, bin int, n long")
        upward = Window.partitionBy("query").orderBy(F.desc("bin"))
        running = counts.groupBy("query", "bin").agg(F.sum("n").alias("n")).withColumn("upto", F.sum("n").over(upward))
        # The bin with the k-th score, or the lowest bin if there are fewer rows; one row for each query of the block.
        found = running.groupBy("query").agg(
            F.max(F.when(F.col("upto") >= block.k, F.col("bin"))).alias("bin"), F.min("bin").alias("lowest")
        )
        wide = bool((block.width > 1).any())
        for r in found.collect():
            slot = r.lowest if r.bin is None else r.bin
            block.low[r.query] += slot * block.width[r.query]
        block.width = -(-block.width // BINS)
        shared.destroy()


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors under ``root`` of each one whose id is divisible by 100."""
    return search(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
