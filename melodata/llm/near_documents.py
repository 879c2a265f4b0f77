"""Near-duplicate documents: MinHash bands propose pairs, odd sketches thin them out, full sets decide.

An odd sketch folds the MinHash samples of a document into a bitmap in which each sample flips
one bit. Samples that two documents share cancel out, so the number of differing bits tells how
many samples differ, most precisely where nearly all agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from melodata.llm.groups import connect
from melodata.llm.joins import join_spread, maybe_in, saved
from melodata.llm.shingles import mix, shingle_set

SHINGLE_WORDS = 5
# Two sets of similarity 0.85 share no band of five samples among 32 once in 10**8 cases.
BANDS, BAND_ROWS = 32, 5
SAMPLES = BANDS * BAND_ROWS
SKETCH_WORDS = 16
_NO_ID = -(1 << 63)
_RNG = np.random.default_rng(7)
_FACTOR = _RNG.integers(1, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _RNG.integers(0, 1 << 63, SAMPLES, dtype=np.uint64)

FEATURES = "doc_id long, n_shingles long, set_key long, set_sum long, bands array<long>, sketch array<long>"


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the ``SAMPLES`` hash functions over a non-empty set."""
    low = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        part = shingles[at : at + 2048]
        np.minimum(low, (part * _FACTOR[:, None] + _SHIFT[:, None]).min(axis=1), out=low)
    return low


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples, each hashed with its number, as ``SKETCH_WORDS`` signed longs."""
    bits = SKETCH_WORDS * 64
    slot = mix(samples + np.arange(len(samples), dtype=np.uint64)) % np.uint64(bits)
    return np.packbits(np.bincount(slot.astype(np.int64), minlength=bits).astype(np.uint8) & 1).view(np.int64)


def differing_bits(similarity: float) -> int:
    """Expected number of differing sketch bits of two sets of this similarity."""
    bits = SKETCH_WORDS * 64
    return round(bits / 2 * (1 - (1 - 2 / bits) ** (2 * SAMPLES * (1 - similarity))))


def _distance(a: Column, b: Column) -> Column:
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_WORDS)), F.lit(0))


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    numbers = np.arange(BANDS, dtype=np.uint64)
    places = np.arange(1, 2 * BAND_ROWS, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
            found = shingle_set(text, SHINGLE_WORDS)
            if not len(found):
                rows.append((doc, 0, None, None, None, None))
                continue
            low = minhash(found)
            bands = mix((mix(low).reshape(BANDS, BAND_ROWS) * places).sum(axis=1, dtype=np.uint64) + numbers)
            keys = np.array([found.sum(dtype=np.uint64), mix(found + np.uint64(1)).sum(dtype=np.uint64)]).view(np.int64)
            rows.append((doc, len(found), keys[0], keys[1], bands.view(np.int64), odd_sketch(low)))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "set_sum", "bands", "sketch"]).astype(
            {"set_key": "Int64", "set_sum": "Int64"}
        )


def _alike(percent: int):
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for one, other in zip(batch["text_a"], batch["text_b"], strict=True):
                x, y = shingle_set(one, SHINGLE_WORDS), shingle_set(other, SHINGLE_WORDS)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]

    return check


def near_documents(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose sets of distinct five-word shingles are alike to ``percent`` or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Rows with the same id count as one document
    in links and are returned one by one; a NULL id counts as the smallest. Returns one row per document:
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept``
    (whether that is its own). Words are split at blanks, tabs and line ends, with A-Z lower-cased.
    A document of fewer than five words is one shingle. Without words, or with a NULL text, it has
    none and is linked with nothing. Links are confirmed on the full sets. An empty table gives
    no rows.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    features = saved(docs.mapInPandas(_features, FEATURES), "features")
    # Documents with equal sets form one class, which its smallest id stands for.
    keyed = features.where("n_shingles > 0").select(
        "doc_id", "n_shingles", F.struct("set_key", "set_sum", "n_shingles").alias("key")
    )
    classes = saved(keyed.groupBy("key").agg(F.min("doc_id").alias("first")), "classes")
    firsts = saved(
        features.join(classes.select(F.col("first").alias("doc_id")), "doc_id").select("doc_id", "bands", "sketch"), "firsts"
    )
    banded = firsts.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("id"))
    shared = saved(banded.groupBy("bucket").count().where("count > 1").select("bucket"), "buckets")
    members = maybe_in(banded, shared, "bucket").join(
        firsts.select(F.col("doc_id").alias("id"), F.col("sketch").alias("sig")), "id"
    )

    def confirm(pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
        texts = saved(maybe_in(docs, ids, "doc_id").join(ids, "doc_id"), "texts")
        one = saved(join_spread(pairs, texts.toDF("a", "text_a"), "a", "b"), "pairs")
        return join_spread(one, texts.toDF("b", "text_b"), "b", "a").mapInPandas(_alike(percent), "a long, b long")

    # One true pair in a hundred thousand at the least similarity has sketches that differ by more.
    found = connect(saved(members, "members"), _distance, differing_bits(percent / 100 - 0.15), confirm, rounds=4)
    labels = classes.join(found.withColumnRenamed("id", "first"), "first", "left").select(
        "key", F.coalesce("label", "first").alias("label")
    )
    labelled = join_spread(keyed, labels, "key", "doc_id").select("doc_id", "n_shingles", "label")
    alone = features.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("label"))
    return labelled.union(alone).select(
        F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif("label", F.lit(_NO_ID)).alias("component_id"),
        (F.col("label") == F.col("doc_id")).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; repeated rows with the same id and text stay once."""
    kept = near_documents(docs, percent).where("kept").select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("id")).distinct()
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    named = docs.select(row, F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64("text").alias("copy"))
    one_each = named.dropDuplicates(["id", "copy"]).join(kept, "id", "left_semi")
    return one_each.select(*(F.col("row")[c].alias(c) for c in docs.columns))


def near_documents_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table under ``root``."""
    return near_documents(spark.read.parquet(f"{root}/documents.parquet"))
