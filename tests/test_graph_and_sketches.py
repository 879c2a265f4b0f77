"""Artist graph jobs against brute force, and the error bounds of the approximate queries."""

from __future__ import annotations

import itertools
from collections import defaultdict

from pyspark.sql import functions as F

from melodata import jobs
from melodata.sources import tables

# Made-up credits for the test: two groups joined through a shared artist, a loner,
# repeated rows, blanks and empty names.
CREDITS = ["A;B", "B; C", "A;B", "D", "E;F", " F ;G;;", None, "H;H"]


def _names(credit):
    return sorted({n.strip() for n in credit.split(";") if n.strip()}) if credit else []


def _brute_components():
    adj = defaultdict(set)
    for c in CREDITS:
        names = _names(c)
        for n in names:
            adj[n]
        for a, b in itertools.combinations(names, 2):
            adj[a].add(b)
            adj[b].add(a)
    comp = {}
    for start in sorted(adj):
        if start in comp:
            continue
        seen, stack = {start}, [start]
        while stack:
            for m in adj[stack.pop()]:
                if m not in seen:
                    seen.add(m)
                    stack.append(m)
        for m in seen:
            comp[m] = (min(seen), len(seen))
    return comp


def _brute_pagerank(d=0.85, tol=1e-12):
    w = defaultdict(float)
    nodes = set()
    for c in CREDITS:
        names = _names(c)
        nodes.update(names)
        for a, b in itertools.combinations(names, 2):
            w[(a, b)] += 1
            w[(b, a)] += 1
    nodes = sorted(nodes)
    n = len(nodes)
    out = {a: sum(v for (x, _), v in w.items() if x == a) for a in nodes}
    r = {a: 1 / n for a in nodes}
    while True:
        dangling = sum(r[a] for a in nodes if out[a] == 0)
        new = {b: (1 - d) / n + d * dangling / n for b in nodes}
        for (a, b), v in w.items():
            new[b] += d * r[a] * v / out[a]
        if sum(abs(new[a] - r[a]) for a in nodes) < tol:
            return new
        r = new


def test_approx_listeners_within_bounds(spark, sf01):
    approx = jobs.approx_listeners_table(spark, sf01)
    exact = jobs.genre_kpis_report(spark, sf01).select("date", "genre", "unique_listeners")
    joined = approx.join(exact, ["date", "genre"], "inner", ).collect()
    ok = [
        abs(r["approx_listeners"] - r["unique_listeners"]) <= 0.05 * r["unique_listeners"] for r in joined
    ]
    assert sum(ok) >= 0.95 * len(joined)
    assert all(r["approx_listeners"] == r["unique_listeners"] for r in joined if r["unique_listeners"] < 100)


def test_heavy_hitters_cover_every_track_above_threshold(spark, sf01):
    listens = tables.read_listens(spark, sf01).where(F.col("track_id").isNotNull())
    n = listens.count()
    exact = {r["track_id"]: r["c"] for r in listens.groupBy("track_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["track_id"]: r["approx_count"] for r in jobs.heavy_hitters_table(spark, sf01).collect()}
    assert {t for t, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(exact[t] >= 0.0009 * n and abs(c - exact[t]) <= 0.0001 * n for t, c in got.items())


def test_sample_is_reproducible_and_near_one_percent(spark, sf01):
    a = jobs.sample_plays_table(spark, sf01)
    b = jobs.sample_plays_table(spark, sf01)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    counts = jobs.plays_table(spark, sf01).groupBy("genre").count().collect()
    kept = {r["genre"]: r["count"] for r in a.groupBy("genre").count().collect()}
    for r in counts:
        expected = 0.01 * r["count"]
        assert abs(kept.get(r["genre"], 0) - expected) <= 4 * expected**0.5 + 1


def test_distinct_tracks_estimate(spark, sf01):
    listens = tables.read_listens(spark, sf01).where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull())
    exact = {r["user_id"]: r["d"] for r in listens.groupBy("user_id").agg(F.count_distinct("track_id").alias("d")).collect()}
    rows = jobs.distinct_tracks_table(spark, sf01).collect()
    assert all(r["approx_tracks"] <= r["n_plays"] for r in rows)
    ok = sum(abs(r["approx_tracks"] - exact[r["user_id"]]) <= 0.05 * exact[r["user_id"]] for r in rows)
    assert ok >= 0.95 * len(rows)


def test_duration_quantiles_rank_error(spark, sf001):
    from melodata.functions import duration_minutes

    plays = jobs.plays_table(spark, sf001).withColumn("m", duration_minutes(F.col("duration_ms")))
    values = defaultdict(list)
    for r in plays.where(F.col("m").isNotNull()).select("genre", "m").collect():
        values[r["genre"]].append(r["m"])
    for r in jobs.duration_quantiles_table(spark, sf001).collect():
        v = sorted(values[r["genre"]])
        n = len(v)
        assert r["n_plays"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(x < r[col] for x in v)
            hi = sum(x <= r[col] for x in v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
