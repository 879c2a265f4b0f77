"""Repair of damaged conversations with the fewest edits, so that user and assistant take turns.

Each turn is kept, given another role or deleted, and empty turns can be inserted anywhere, until the
roles read: perhaps a system turn, then user and assistant in turn. All ways to do that are paths through a graph
whose nodes say how far the turns are read and which role came last. A path weighs one large integer: its
high digits hold the cost, and below them each edit has a digit at its place, so that the smallest
integer belongs to the cheapest edits and, among these, to those that read first in the alphabet.

Long conversations are cut into blocks of turns. A block yields the best way between each pair of nodes at its two ends,
and the ways of successive blocks are joined. That is exact: of two ways of equal cost through the same turns, neither
list of edits begins with the other, so what follows can't change which one comes first.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodata.llm.joins import saved

BLOCK_TURNS = 1000
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
SPACES = " \t\n\x0b\f\r"
# Nodes: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLE = {USER: "user", ASSISTANT: "assistant"}
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
_LETTERS = "\0DIKR"  # digits in alphabetical order; 0 fills the end
_NO_ID = -(1 << 63)

Way = tuple[int, str]  # cost and edits

FOUND = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED = "conv_id long, place long, role string, text string, edit string"
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _keep_least(best: dict, node: int, way: tuple) -> None:
    if node not in best or way < best[node]:
        best[node] = way


@lru_cache(maxsize=1 << 12)
def best_ways(initials: str, faults: str, start: int) -> dict[int, Way]:
    """The best edits of a run of turns that lead from ``start`` to each node; insertions come before a turn, never last."""
    places = 3 * len(initials)  # at most two insertions before each turn

    def edit(way: tuple[int, int], cost: int, letter: str) -> tuple[int, int]:
        weight, at = way
        return weight + (cost << 3 * places) + (_LETTERS.index(letter) << 3 * (places - 1 - at)), at + 1

    best = {start: (0, 0)}
    for initial, fault in zip(initials, faults, strict=True):
        for _ in range(2):  # more than two insertions in a row never pay
            for node, way in list(best.items()):
                _keep_least(best, _NEXT[node], edit(way, INSERT_COST, "I"))
        after: dict[int, tuple[int, int]] = {}
        for node, way in best.items():
            _keep_least(after, node, edit(way, DELETE_COST, "D"))
            if fault in (BLANK, DUPLICATE):
                continue
            cost = TRUNCATED_COST if fault == TRUNCATED else 0
            if (node, initial) in _KEPT:
                _keep_least(after, _KEPT[node, initial], edit(way, cost, "K"))
            _keep_least(after, _NEXT[node], edit(way, cost + RENAME_COST, "R"))
        best = after
    return {
        node: (weight >> 3 * places, "".join(_LETTERS[weight >> 3 * (places - 1 - k) & 7] for k in range(length)))
        for node, (weight, length) in best.items()
    }


def join_ways(ways: dict[int, Way], initials: str, faults: str) -> dict[int, Way]:
    """Continue the best edits so far through another block of turns."""
    after: dict[int, Way] = {}
    for start, (cost, edits) in ways.items():
        for node, (more, letters) in best_ways(initials, faults, start).items():
            _keep_least(after, node, (cost + more, edits + letters))
    return after


def last_ways(ways: dict[int, Way]) -> Way:
    """The best edits that leave nothing or end with an assistant's turn, which may have to be inserted."""
    missing = {START: 0, ASSISTANT: 0, USER: 1, SYSTEM: 2}
    return min((cost + missing[n] * INSERT_COST, edits + "I" * missing[n]) for n, (cost, edits) in ways.items())


class Conversation:
    """Faults and best edits of one conversation, whose blocks are added in order."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.ways: dict[int, Way] = {START: (0, "")}
        self.faults = Counter()
        self.last = ""
        self.illegal = self.turns = self.low = self.high = 0

    def add(self, block: tuple) -> None:
        if block.turns:
            self.turns += block.turns - (self.turns > 0 and block.low == self.high)
            self.low, self.high = self.low if self.turns > block.turns else block.low, block.high
        self.faults.update(block.faults)
        follows = self.last + block.initials
        self.illegal += sum(a + b not in ("su", "ua", "au") for a, b in pairwise(follows))
        self.last = follows[-1]
        self.ways = join_ways(self.ways, block.initials, block.faults)

    def row(self) -> tuple:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *(self.faults[f] for f in (BLANK, DUPLICATE, TRUNCATED)), self.illegal, *last_ways(self.ways))


def _repairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from its blocks, which come in order."""
    columns, now = ["conv_id", *_COUNTS, "audit"], None
    for batch in batches:
        done = []
        for block in batch.itertuples(index=False):
            if now is None or block.conv_id != now.conv_id:
                done += [now.row()] if now else []
                now = Conversation(block.conv_id)
            now.add(block)
        yield pd.DataFrame(done, columns=columns)
    yield pd.DataFrame([now.row()] if now else [], columns=columns)


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The repaired turns of conversations whose edits come as a first row, followed by their turns in order."""
    columns = ["conv_id", "place", "role", "text", "edit"]
    conv, edits, at, node, place = None, "", 0, START, 0
    for batch in batches:
        out = []

        def insert() -> None:
            nonlocal at, node, place
            while edits[at : at + 1] == "I":
                at, node, place = at + 1, _NEXT[node], place + 1
                out.append((conv, place, _ROLE[node], "", "I"))

        for conv_id, order, role, text in zip(batch["conv_id"], batch["place"], batch["role"], batch["text"], strict=True):
            if order < 0:
                conv, edits, at, node, place = conv_id, text, 0, START, 0
            else:
                edit, at = edits[at], at + 1
                if edit != "D":
                    node = _KEPT[node, role[0]] if edit == "K" else _NEXT[node]
                    place += 1
                    out.append((conv, place, role if edit == "K" else _ROLE[node], text, edit))
            insert()
        yield pd.DataFrame(out, columns=columns)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A hash of each conversation's turns, which come in order."""
    conv, digest = None, None
    for batch in batches:
        done = []
        for conv_id, place, role, text in zip(batch["conv_id"], batch["place"], batch["role"], batch["text"], strict=True):
            if place == 1:
                done += [(conv, digest.hexdigest())] if digest else []
                conv, digest = conv_id, hashlib.sha256()
            digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    yield pd.DataFrame([(conv, digest.hexdigest())] if digest else [], columns=["conv_id", "repaired_sha256"])


def in_order(turns: DataFrame) -> DataFrame:
    """Turns with the number ``place`` that follows their order, the initial of their role and their own fault.

    The sort deals a long conversation over many tasks.
    """
    named = turns.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(_NO_ID)).alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    initial, ending = F.substring("role", 1, 1), F.rtrim("text", F.lit(SPACES))
    return named.orderBy("conv_id", "turn", "role", "text").select(
        "*",
        F.monotonically_increasing_id().alias("place"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        F.when(ending == "", BLANK).when(F.right(ending, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED).alias("fault"),
    )


def find_repairs(ordered: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation of ``in_order`` turns, saved."""
    first = ordered.groupBy("conv_id", "role", F.md5("text")).agg(F.min("place").alias("place"))
    seen = F.when((F.col("fault") != BLANK) & F.col("new").isNull(), DUPLICATE).otherwise(F.col("fault"))
    marked = ordered.select("conv_id", "turn", "place", "initial", "fault").join(
        first.select("place", F.lit(True).alias("new")), "place", "left"
    )
    steps = F.array_sort(F.collect_list(F.struct("place", "initial", seen.alias("fault"))))
    blocks = marked.groupBy("conv_id", F.floor(F.col("place") / BLOCK_TURNS).alias("block")).agg(
        F.coalesce(F.min("turn"), F.lit(0)).alias("low"),
        F.coalesce(F.max("turn"), F.lit(0)).alias("high"),
        F.size(F.collect_set("turn")).alias("turns"),
        steps.alias("steps"),
    )
    texts = (F.array_join(F.col(f"steps.{c}"), "").alias(f"{c}s") for c in ("initial", "fault"))
    return blocks.select("conv_id", "block", "low", "high", "turns", *texts).repartition("conv_id").sortWithinPartitions(
        "conv_id", "block"
    ).mapInPandas(_repairs, FOUND)


def repaired_turns(ordered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that the edits leave, with their new ``place`` (from 1), ``role``, ``text`` and ``edit`` (K, R or I).

    Conversations are streamed turn by turn, so one may be longer than a task's memory. Each lies in
    one partition, in order.
    """
    edits = repairs.select("conv_id", F.lit(-1).alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = edits.union(ordered.select("conv_id", "place", "role", "text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInPandas(_edited, REPAIRED)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and a hash of the repaired text of each conversation.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken by number, those without
    one first, and by role and text where numbers repeat. A NULL role or text counts as one space, and turns with a NULL
    ``conv_id`` are one conversation. ``conversations`` may name further ids in ``conv_id``, which get a row even
    if they have no turns. Without either there are no rows.

    A turn is blank without any text but spaces, a duplicate if an earlier one has the same role and text, and truncated
    if it doesn't end in a full stop, question or exclamation mark; only its first fault counts. Keeping a turn is free,
    another role costs 3, a deletion 4, and an inserted empty turn 3; a truncated turn that stays costs 3
    more. Blank turns and duplicates must go.

    Returns ``conv_id``, ``gaps`` (turn numbers missing in between), the number of ``blank``, ``duplicate`` and ``truncated``
    turns, ``illegal`` (neighbours whose roles can't follow each other), ``cost``, ``audit`` (the edits' initials in order)
    and ``repaired_sha256`` (of the lines role:text). The hash takes a conversation's text in order, so a single
    task streams it; all other steps deal long conversations over many.
    """
    ordered = saved(in_order(turns), "turns")
    repairs = saved(find_repairs(ordered), "repairs")
    digests = repaired_turns(ordered, repairs).mapInPandas(_digests, "conv_id long, repaired_sha256 string")
    found = repairs.join(digests, "conv_id", "left")
    if conversations is not None:
        ids = conversations.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(_NO_ID)).alias("conv_id")).distinct()
        found = found.join(ids, "conv_id", "full")
    return found.select(
        F.nullif("conv_id", F.lit(_NO_ID)).alias("conv_id"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in _COUNTS),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
