"""Removal of long byte strings that stand in a corpus more than once.

A suffix array of every byte would be many times as large as the corpus. So each window of
``LENGTH`` bytes is named by one anchor inside it, the least hash of ``ANCHOR`` bytes; equal windows have
equal anchors. Windows with the same anchor form a stretch. Stretches that are equal as a whole are settled
by counting. Where stretches share their anchor and then differ, an enhanced suffix array of their
contexts is scanned with a stack: its common-prefix intervals whose members follow different bytes are the
maximal repeats, with all their places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from melodata.llm.joins import join_spread, maybe_in, saved
from melodata.llm.shingles import mix

LENGTH = 200
ANCHOR = 64
REACH = LENGTH - ANCHOR + 1  # anchors to choose from in a window
# Different stretches with one anchor that go into one suffix array; of more, the windows are counted.
MOST_VARIANTS = 1000
_SEGMENT = 1 << 20
_SUFFIXES = 60_000
_TABLE_ROWS = 200_000
_DIVERSE = -1
_RNG = np.random.default_rng(11)
_BYTE = _RNG.integers(1, (1 << 64) - 1, 256, dtype=np.uint64, endpoint=True)
_STEP = int(_RNG.integers(1 << 62, 1 << 63)) * 2 + 5 & (1 << 64) - 1
_powers: list[np.ndarray] = []


def _sums(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums for hashes of any part, and the factors that make them independent of its place."""
    if not _powers:
        for step in (_STEP, pow(_STEP, -1, 1 << 64)):
            row = np.full(_SEGMENT + LENGTH, step, np.uint64)
            row[0] = 1
            _powers.append(np.cumprod(row, dtype=np.uint64))
    up, down = _powers
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * up[: len(raw)], dtype=np.uint64))), down


def stretches(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with the same anchor: hashes of the anchor and of the whole run, its first and last window."""
    raw = np.frombuffer(text, np.uint8)
    for at in range(0, len(raw) - LENGTH + 1, _SEGMENT):
        part = raw[at : at + _SEGMENT + LENGTH - 1]
        sums, down = _sums(part)
        marks = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(part) - ANCHOR + 1])
        ranked = (marks & ~np.uint64((1 << 24) - 1)) | np.arange(len(marks), dtype=np.uint64)  # ties go to the left
        windows = len(marks) - REACH + 1
        blocks = np.concatenate((ranked, np.full(-len(ranked) % REACH, (1 << 64) - 1, np.uint64))).reshape(-1, REACH)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(back[:windows], ahead[REACH - 1 : REACH - 1 + windows])
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        last = np.append(first[1:], windows) - 1
        anchor = (least[first] & np.uint64((1 << 24) - 1)).astype(np.int64)
        whole = mix((sums[last + LENGTH] - sums[first]) * down[first]) + mix((anchor - first).astype(np.uint64))
        yield marks[anchor].view(np.int64), whole.view(np.int64), first + at, last + at


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches of many texts to a table, as short texts have few."""
    found: list[tuple[np.ndarray, ...]] = []

    def table() -> pd.DataFrame:
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        found.clear()
        return pd.DataFrame(dict(zip(("doc_id", "copy", "anchor", "whole", "first", "last"), columns, strict=True)))

    for batch in batches:
        rows = 0
        for doc, copy, text in zip(batch["doc_id"], batch["copy"], batch["text"], strict=True):
            for part in stretches(text.encode("utf-8", "surrogatepass")):
                n = len(part[0])
                found.append((np.full(n, doc), np.full(n, copy), *part))
                rows += n
                if rows > _TABLE_ROWS:
                    yield table()
                    rows = 0
        if found:
            yield table()


def maximal_repeats(common: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of the common-prefix intervals of ``least`` or more whose members follow different bytes.

    ``common`` holds the length of the prefix that each sorted suffix shares with the one before it,
    ``before`` the byte in front of each suffix. Children are reported before their parents.
    """
    lengths: list[int] = []
    firsts: list[int] = []
    lefts: list[int] = []
    shared, left_of = [*common[1:].tolist(), 0], before.tolist()
    for i, length in enumerate(shared):
        at, left = i, left_of[i]
        while lengths and lengths[-1] > length:
            whole, at, own = lengths.pop(), firsts.pop(), lefts.pop()
            left = left if left == own else _DIVERSE
            if left == _DIVERSE:
                yield whole, at, i
        if lengths and lengths[-1] == length:
            lefts[-1] = left if left == lefts[-1] else _DIVERSE
        elif length >= least:
            lengths.append(length)
            firsts.append(at)
            lefts.append(left)


def repeated_windows(contexts: list[bytes]) -> list[np.ndarray]:
    """For each context, which of its windows stand in these contexts more than once."""
    sizes = np.array([len(x) for x in contexts])
    width = int(sizes.max())
    table = np.zeros((len(contexts), 2 * width), np.uint8)
    for row, text in zip(table, contexts):
        row[: len(text)] = np.frombuffer(text, np.uint8)
    counts = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(contexts)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = np.lib.stride_tricks.sliding_window_view(table, width, axis=1)[owner, place]
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    ranked, rest = suffixes[order], (sizes[owner] - place)[order]
    differ = ranked[1:] != ranked[:-1]
    same = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common = np.concatenate(([0], np.minimum(same, np.minimum(rest[1:], rest[:-1]))))
    before = np.where(place > 0, table[owner, place - 1].astype(np.int64), _DIVERSE)[order]  # a context's start counts as different
    best = np.zeros(len(order), np.int64)
    for length, first, last in maximal_repeats(common, before, LENGTH):
        np.maximum(best[first : last + 1], length, out=best[first : last + 1])
    marks = np.zeros((len(contexts), int(counts.max()) + 1), np.int64)
    found = np.flatnonzero(best)
    np.add.at(marks, (owner[order[found]], place[order[found]]), 1)
    np.add.at(marks, (owner[order[found]], place[order[found]] + best[found] - LENGTH + 1), -1)
    return [row[:n] > 0 for row, n in zip(np.cumsum(marks, axis=1), counts)]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2].astype(np.int32), edges[1::2].astype(np.int32) - 1


_REPEATS = "anchor long, whole long, froms array<int>, tos array<int>"


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Find repeated windows among contexts sorted by anchor, some whole anchors at a time."""

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        runs = [_runs(x) for x in repeated_windows(list(rows["context"]))]
        return rows[["anchor", "whole"]].assign(froms=[a for a, _ in runs], tos=[b for _, b in runs])

    waiting: list[pd.DataFrame] = []
    for batch in batches:
        step = max(1, _SUFFIXES // REACH)
        for at in range(0, len(batch), step):
            waiting.append(batch.iloc[at : at + step])
            rows = pd.concat(waiting)
            complete = rows["anchor"] != rows["anchor"].iloc[-1]
            if complete.sum() >= step:
                yield settle(rows[complete])
                rows = rows[~complete]
            waiting = [rows]
    if waiting:
        yield settle(pd.concat(waiting))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut the contexts of the asked-for stretches out of whole texts."""
    for batch in batches:
        for text, asked in zip(batch["text"], batch["asked"], strict=True):
            raw = text.encode("utf-8", "surrogatepass")
            rows = [(x["anchor"], x["whole"], x["large"], raw[x["first"] : x["last"] + LENGTH]) for x in asked]
            yield pd.DataFrame(rows, columns=["anchor", "whole", "large", "context"])


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Two hashes of each window of each context."""
    for batch in batches:
        for anchor, whole, text in zip(batch["anchor"], batch["whole"], batch["context"], strict=True):
            sums, down = _sums(np.frombuffer(text, np.uint8))
            plain = (sums[LENGTH:] - sums[:-LENGTH]) * down[: len(text) - LENGTH + 1]
            half = LENGTH // 2
            start = (sums[half : len(sums) - half] - sums[:-LENGTH]) * down[: len(text) - LENGTH + 1]
            one, other = mix(plain).view(np.int64), mix(start).view(np.int64)
            yield pd.DataFrame({"anchor": anchor, "whole": whole, "place": np.arange(len(one), dtype=np.int32), "one": one, "other": other})


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, froms, tos in zip(batch["doc_id"], batch["text"], batch["froms"], batch["tos"], strict=True):
            raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
            kept, spans = raw, 0
            if froms is not None and len(froms):
                marks = np.zeros(len(raw) + 1, np.int32)
                np.add.at(marks, froms, 1)
                np.add.at(marks, tos + LENGTH, -1)
                gone = np.cumsum(marks[:-1]) > 0
                kept, spans = raw[~gone], len(_runs(gone)[0])
            rows.append((doc, len(raw), len(raw) - len(kept), spans, kept.tobytes()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a string of ``LENGTH`` bytes that also starts elsewhere in the corpus.

    Takes ``doc_id`` and ``text`` and returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept`` (the remaining bytes, joined). Texts are read as UTF-8, and a string lies in one document.
    No occurrence is spared, so texts of that length that repeat vanish, as do repeated rows. NULL texts count as
    empty, other columns are ignored, and an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    # Rows with the same id are told apart by their text; if that repeats too, they share their fate.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash(text).alias("copy"), text.alias("text"))
    doc = F.struct("doc_id", "copy")
    found = saved(
        texts.where(F.octet_length("text") >= LENGTH).mapInPandas(
            _stretches, "doc_id long, copy int, anchor long, whole long, first int, last int"
        ),
        "stretches",
    )
    variants = saved(found.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("n")), "variants")
    unsettled = saved(
        variants.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1").select("anchor", (F.col("variants") > MOST_VARIANTS).alias("large")),
        "anchors",
    )
    places = maybe_in(found, unsettled, "anchor")
    one_each = places.groupBy("anchor", "whole").agg(F.min(F.struct("doc_id", "copy", "first", "last")).alias("at")).join(unsettled, "anchor")
    asked = saved(
        one_each.groupBy(F.struct("at.doc_id", "at.copy").alias("doc")).agg(
            F.collect_list(F.struct("anchor", "whole", "large", "at.first", "at.last")).alias("asked")
        ),
        "asked",
    )
    wanted = maybe_in(texts.select(doc.alias("doc"), "text"), asked, "doc").join(asked, "doc").select("text", "asked")
    contexts = saved(wanted.mapInPandas(_cut, "anchor long, whole long, large boolean, context binary"), "contexts")

    few = contexts.where("NOT large").select("anchor", "whole", "context")
    compared = few.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_compare, _REPEATS).where("size(froms) > 0")
    settled = variants.where("n > 1").select("anchor", "whole", F.lit(True).alias("all"))
    runs = compared.unionByName(_count_windows(contexts.where("large"))).join(settled, ["anchor", "whole"], "full")
    repeated = saved(runs.select(F.struct("anchor", "whole").alias("stretch"), F.coalesce("all", F.lit(False)).alias("all"), "froms", "tos"), "repeats")

    hits = join_spread(found.withColumn("stretch", F.struct("anchor", "whole")), repeated, "stretch", "first")

    def shifted(by: Column, whole: Column) -> Column:
        return F.when(F.col("all"), F.array(whole)).otherwise(F.transform(by, lambda x: x + F.col("first")))

    spans = hits.select(doc.alias("doc"), shifted(F.col("froms"), F.col("first")).alias("froms"), shifted(F.col("tos"), F.col("last")).alias("tos"))
    by_doc = spans.groupBy("doc").agg(F.flatten(F.collect_list("froms")).alias("froms"), F.flatten(F.collect_list("tos")).alias("tos"))
    joined = texts.select("doc_id", "text", doc.alias("doc")).join(by_doc, "doc", "left").select("doc_id", "text", "froms", "tos")
    return joined.mapInPandas(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _count_windows(contexts: DataFrame) -> DataFrame:
    """Repeated windows of contexts whose anchor has too many variants for one task: each window is counted."""
    windows = saved(contexts.mapInPandas(_windows, "anchor long, whole long, place int, one long, other long"), "windows")
    often = windows.groupBy("one", "other").count().where("count > 1").select(F.struct("one", "other").alias("window"))
    hits = join_spread(windows.withColumn("window", F.struct("one", "other")), often, "window", "whole")
    places = hits.groupBy("anchor", "whole").agg(F.collect_list("place").alias("froms"))
    return places.select("anchor", "whole", "froms", F.col("froms").alias("tos"))


def repeats_report(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document under ``root`` once its repeated strings are removed."""
    found = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
