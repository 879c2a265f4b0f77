"""Exact listener-set Jaccard neighbours against a brute-force statement of the same rule."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pytest

from conftest import assert_same_rows, duck
from melodata.operators import similarity
from melodata.sources import tables


def test_cooccurrence_counts_match_brute_force():
    rng = np.random.default_rng(7)
    n_users, n_left, n_right = 40, 9, 7
    left = {(int(u), int(t)) for u, t in zip(rng.integers(0, n_users, 120), rng.integers(0, n_left, 120))}
    right = {(int(u), int(t)) for u, t in zip(rng.integers(0, n_users, 90), rng.integers(0, n_right, 90))}
    lu, lt = (np.array(x, dtype=np.int64) for x in zip(*sorted(left)))
    ru, rt = (np.array(x, dtype=np.int64) for x in zip(*sorted(right)))
    want = np.zeros((n_left, n_right), dtype=np.int64)
    for u, i in left:
        for v, j in right:
            if u == v:
                want[i, j] += 1
    # A tiny chunk size forces many chunks, including single-entry ones.
    for chunk in (1, 5, 10_000):
        got = similarity.cooccurrence_counts(lu, lt, ru, rt, n_users, n_left, n_right, chunk)
        assert (got == want).all()


@pytest.mark.parametrize(
    "tracks_per_block,rows_per_cell",
    [
        (similarity.TRACKS_PER_BLOCK, similarity.ROWS_PER_CELL),
        (17, similarity.ROWS_PER_CELL),  # many track blocks, whole listener sets per task
        (40, 500),  # many track and listener blocks: partial counts summed per pair
    ],
)
def test_similar_tracks_match_brute_force(spark, sf001, tracks_per_block, rows_per_cell):
    got = similarity.similar_tracks(
        tables.read_listens(spark, sf001), tracks_per_block=tracks_per_block, rows_per_cell=rows_per_cell
    )
    assert got.columns == ["track_id", "rank", "other_track_id", "similarity"]
    want = duck(sf001).execute(similarity.SIMILAR_TRACKS_SQL).fetchall()
    assert len(want) > 0
    assert_same_rows(got, want, digits=12)


def test_similar_tracks_on_odd_rows(spark, odd_dir):
    if not os.path.exists(os.path.join(odd_dir, "listens.parquet")):
        pytest.skip("no listens table among the odd tables")
    for tracks_per_block, rows_per_cell in ((similarity.TRACKS_PER_BLOCK, similarity.ROWS_PER_CELL), (400, 5000)):
        got = similarity.similar_tracks(
            tables.read_listens(spark, odd_dir), tracks_per_block=tracks_per_block, rows_per_cell=rows_per_cell
        )
        want = duck(odd_dir).execute(similarity.SIMILAR_TRACKS_SQL).fetchall()
        assert_same_rows(got, want, digits=12)


def _brute_force(rows, k=10):
    sets = {}
    for user, track in rows:
        if user is not None and track is not None:
            sets.setdefault(track, set()).add(user)
    out = []
    for t, a in sets.items():
        scored = []
        for o, b in sets.items():
            if o != t and a & b:
                scored.append((-(len(a & b) / len(a | b)), o))
        for rank, (neg, o) in enumerate(sorted(scored)[:k], start=1):
            out.append((t, rank, o, -neg))
    return out


def test_similar_tracks_on_built_rows(spark):
    # Made-up listens: a track everyone hears, exact duplicates, NULL ids, tied
    # similarities decided by track id, a non-ASCII id and a track nobody shares.
    rows = [(u, "hit") for u in range(30)]
    rows += [(u, f"t{u % 12:02d}") for u in range(30)] * 2
    rows += [(u, f"t{(u * 7) % 12:02d}") for u in range(0, 30, 3)]
    rows += [(None, "hit"), (None, "t01"), (5, None), (None, None)]
    rows += [(100, "solo"), (101, "Ä-track"), (1, "Ä-track"), (2, "Ä-track")]
    listens = spark.createDataFrame(rows, "user_id long, track_id string")
    want = _brute_force(rows)
    for tracks_per_block, rows_per_cell in ((similarity.TRACKS_PER_BLOCK, similarity.ROWS_PER_CELL), (4, 10)):
        got = similarity.similar_tracks(listens, tracks_per_block=tracks_per_block, rows_per_cell=rows_per_cell)
        assert_same_rows(got, want, digits=12)


def test_little_is_shuffled_for_tracks_with_few_common_listeners(spark):
    # Made-up listens: 3000 pairs of tracks, each with two listeners of its own.
    rows = spark.range(12_000).selectExpr("id div 2 AS user_id", "concat('t', id div 4 * 2 + id % 2) AS track_id")
    disks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def files():
        return {path: path.stat().st_size for disk in disks for path in Path(disk).rglob("shuffle_*.data")}

    before = files()
    found = similarity.similar_tracks(rows, tracks_per_block=60).collect()
    shuffled = sum(size for path, size in files().items() if path not in before)
    assert len(found) == 6000 and {r.similarity for r in found} == {1.0}
    assert shuffled < 3_000_000
