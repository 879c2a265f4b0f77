"""Toxicity scoring: the segment scan against brute force, and accuracy on held-out made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from melodata.llm.toxicity import fit_toxicity, passages, score_toxicity


def _brute(weights: list[float]) -> set[tuple[int, int]]:
    """Take the best segment, then do the same to its left and right."""

    def search(lo, hi):
        best = max(
            ((sum(weights[a : b + 1]), a - b, -a, a, b) for a in range(lo, hi) for b in range(a, hi)), default=(0,)
        )
        if best[0] <= 0:
            return set()
        a, b = best[3], best[4]
        return {(a, b)} | search(lo, a) | search(b + 1, hi)

    return search(0, len(weights))


def test_segments_match_recursive_search():
    rng = random.Random(1)
    for _ in range(300):
        weights = [rng.choice([-1, 1]) * (rng.random() + 0.01) for _ in range(rng.randrange(25))]
        found = passages(np.array(weights, float))
        assert {(a, b) for a, b, _ in found} == _brute(weights)
        assert all(s == pytest.approx(sum(weights[a : b + 1])) for a, b, s in found)


def test_held_out_texts(spark):
    rng = random.Random(2)
    plain = ["".join(rng.choices("abdegiklmnoprst", k=rng.randrange(2, 9))) for _ in range(800)]
    insults = ["zulgor", "vraxic", "zulgorish", "vraxical", "quompest"]  # stand-ins made up for the test

    def text(toxic):
        words = rng.choices(plain, k=rng.randrange(30, 300))
        for _ in range(rng.randrange(3, 9) * toxic):
            words[rng.randrange(len(words))] = rng.choice(insults)
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0), "x") for i in range(1500)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _, _ in rows] + [(9000, None, ""), (9001, "", "")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, y) for i, _, y, _ in rows if i < 1000] + [(1, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs.select("doc_id", "text"), labels)
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert len(got) == 1502 and all(0 <= r.score <= 1 for r in got.values())
    right = sum(got[i].predicted == y for i, _, y, _ in rows[1000:])
    assert right >= 490
    assert got[9000].predicted == got[9001].predicted == 0


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in score_toxicity(docs, model).collect()] == [0.0]


def test_many_toxic_words_take_linear_time():
    falling = np.tile([1.0, -1.5], 100_000)  # each segment starts lower than all before it
    assert len(passages(falling)) == 100_000
    rising = np.concatenate((falling, np.tile([1.5, -1.0], 100_000)))
    assert passages(rising)[-1][0] == 200_000
