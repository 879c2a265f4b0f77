"""Top-k search against scoring every pair in Python."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from melodata.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def _expected(rows, k):
    whole = {}
    for at, (i, v, _) in enumerate(rows):
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[at] = (i, [math.floor(1024 * x) for x in v])
    want = []
    for i, q in whole.values():
        if i % 10 == 0:
            found = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in whole.values() if j != i)
            want += [(i, rank, j, -s) for rank, (s, j) in enumerate(found[:k], 1)]
    return sorted(want)


def _search(spark, rows, k):
    found = nearest.search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, k)
    return sorted(tuple(r) for r in found.collect())


def test_same_rows_as_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 7)
    rng = random.Random(8)
    vectors = [[rng.choice([-1, 1]) * rng.randrange(512) / 256 for _ in range(6)] for _ in range(60)]
    rows = [(i, rng.choice(vectors), "clash") for i in range(400)]  # many ties
    rows += [(400, None, ""), (410, [1.0, None], ""), (420, [math.nan] * 6, ""), (430, [math.inf] * 6, ""), (None, vectors[0], "")]
    rows += [(440, [0.0] * 6, ""), (450, [], ""), (460, [3000.0, -2.5], ""), (20, vectors[3], "")]  # odd lengths, a repeated id
    assert _search(spark, rows, 10) == _expected(rows, 10)


def test_few_or_no_candidates(spark):
    rows = [(10, [0.5, 0.25], ""), (11, [1.0, 1.0], ""), (12, [-1.0, 1.0], "")]
    assert _search(spark, rows, 10) == _expected(rows, 10)
    assert _search(spark, rows[:1], 10) == []
    assert _search(spark, [], 10) == []
