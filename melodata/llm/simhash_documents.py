"""Near-duplicate documents by SimHash: an inverted index over fingerprint bytes counts what two documents share.

Two fingerprints that differ in at most two bits differ in at most two of their eight bytes, so six bytes
stand equal at the same places. Fingerprints meet in cells that fix four or six of their bytes. In a cell, an
index from place and byte to fingerprints counts the equal bytes of each pair; only pairs that reach
six are compared bit by bit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodata.llm.groups import components
from melodata.llm.joins import join_spread, saved

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_BITS = 2
LEAST_BYTES = 8 - MOST_BITS
# Fingerprints in a cell of four fixed bytes, above which it is divided into cells of six.
CROWD = 1000
_STEP = 1 << 20  # bytes of text that are cut into words at once
_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_NO_ID = -(1 << 63)


def _mask(places: tuple[int, ...]) -> int:
    """The 64 bits of the given bytes, as a signed long."""
    bits = sum(0xFF << 8 * p for p in places)
    return bits - (1 << 64) if bits >> 63 else bits


# Of four pairs of bytes, two differing bytes leave two pairs whole.
WIDE = [_mask((2 * a, 2 * a + 1, 2 * b, 2 * b + 1)) for a, b in combinations(range(4), 2)]
NARROW = [_mask(places) for places in combinations(range(8), LEAST_BYTES)]


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, about a megabyte at a time."""
    at = 0
    while at < len(text):
        gap = _BLANK.search(text, at + _STEP)
        end = gap.start() if gap else len(text)
        yield text[at:end].split()
        at = end


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's three-word shingles as a signed long; 0 without words."""
    ones, total, words = np.zeros(64, np.int64), 0, []

    def count(runs: list[bytes]) -> None:
        found = np.array([xxhash.xxh64_intdigest(r, HASH_SEED) for r in runs], ">u8")
        np.add(ones, np.unpackbits(found.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64), out=ones)

    for more in _words((text or "").encode("utf-8", "surrogatepass").lower()):
        words += more
        if len(words) >= SHINGLE_WORDS:
            runs = list(map(b" ".join, zip(*(words[k:] for k in range(SHINGLE_WORDS)), strict=False)))
            count(runs)
            total += len(runs)
            words = words[1 - SHINGLE_WORDS :]
    if words and not total:
        count([b" ".join(words)])
        total = 1
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t) for t in batch["text"]]})


class ByteIndex:
    """Where each byte value stands at each of the eight places of a list of fingerprints."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        self.bytes = prints.view(np.uint8).reshape(-1, 8)
        self.order = np.argsort(self.bytes, axis=0, kind="stable").T
        self.starts = [np.searchsorted(self.bytes[o, p], np.arange(257)) for p, o in enumerate(self.order)]

    def near(self, one: int) -> np.ndarray:
        """Places in the list whose fingerprints differ from that of ``one`` in ``MOST_BITS`` bits at most."""
        own = self.bytes[one]
        hits = [self.order[p][self.starts[p][b] : self.starts[p][b + 1]] for p, b in enumerate(own.tolist())]
        tally = np.bincount(np.concatenate(hits), minlength=len(self.prints))
        enough = np.flatnonzero(tally >= LEAST_BYTES)
        return enough[np.bitwise_count(self.prints[enough] ^ self.prints[one]) <= MOST_BITS]


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that join the members of each cell as all its pairs would: one for each member but the first of a group."""
    for batch in batches:
        ones, others = [], []
        for ids, prints in zip(batch["ids"], batch["prints"], strict=True):
            index, free = ByteIndex(np.asarray(prints, np.int64).view(np.uint64)), np.ones(len(ids), bool)
            for first in range(len(ids)):
                reached = [first] if free[first] else []
                free[first] = False
                while reached:
                    near = index.near(reached.pop())
                    near = near[free[near]]
                    free[near] = False
                    reached += near.tolist()
                    ones += [ids[first]] * len(near)
                    others += list(ids[near])
        yield pd.DataFrame({"a": ones, "b": others}, dtype=np.int64)


def _in_cells(rows: DataFrame, masks: F.Column) -> DataFrame:
    return rows.withColumn("mask", F.explode(masks)).withColumn("cell", F.col("fingerprint").bitwiseAND(F.col("mask")))


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints (first, fingerprint) that connect all near ones.

    A crowded cell is divided by two more bytes in all ways. Then 16 bits are left to differ, so no cell holds over
    65,536 fingerprints, whatever the table's size.
    """
    wide = _in_cells(prints, F.array(*map(F.lit, WIDE)))
    crowded = saved(wide.groupBy("mask", "cell").count().where(F.col("count") > CROWD).select("mask", "cell"), "crowded")
    within = F.filter(F.array(*map(F.lit, NARROW)), lambda m: m.bitwiseAND(F.col("mask")) == F.col("mask"))
    divided = _in_cells(wide.join(crowded, ["mask", "cell"], "left_semi").withColumn("finer", within), F.col("finer"))
    cells = wide.join(crowded, ["mask", "cell"], "left_anti").unionByName(divided.select(*wide.columns).distinct())
    met = cells.groupBy("mask", "cell").agg(F.collect_list("first").alias("ids"), F.collect_list("fingerprint").alias("prints"))
    return met.where(F.size("ids") > 1).select("ids", "prints").mapInPandas(_links, "a long, b long")


def simhash_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose 64-bit SimHash fingerprints differ in two bits or fewer.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per row: ``doc_id``, ``fingerprint``
    (16 hex digits) and ``component_id``, the smallest id reachable over links. Words are split at blanks, tabs and line
    ends, with A-Z lower-cased. A text of fewer than three words is one shingle. Without words, or with a NULL text, the
    fingerprint is zero and is linked like any other. Rows with the same id are fingerprinted one by one; groups
    with the same smallest id are one. A NULL id counts as the smallest. An empty table gives no rows.
    """
    named = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    prints = saved(named.mapInPandas(_fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    # Equal fingerprints form one class, which its smallest id stands for.
    classes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "classes")
    found = components(saved(links(classes), "links")).withColumnRenamed("id", "first")
    labels = classes.join(found, "first", "left").select("fingerprint", F.coalesce("label", "first").alias("label"))
    return join_spread(prints, labels, "fingerprint", "doc_id").select(
        F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.nullif("label", F.lit(_NO_ID)).alias("component_id"),
    )


def simhash_report(spark: SparkSession, root: str) -> DataFrame:
    """SimHash groups of the documents table under ``root``."""
    return simhash_groups(spark.read.parquet(f"{root}/documents.parquet"))
