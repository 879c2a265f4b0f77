"""Plays running at the same moment against a count at every start."""

from __future__ import annotations

import datetime as dt
import random

from conftest import normalized

from melodata.operators.concurrency import peak_concurrent_plays

DAY = dt.timedelta(days=1)


def _expected(plays, lengths):
    runs = [(t, t + dt.timedelta(milliseconds=lengths[k])) for k, t in plays if k in lengths]
    days = sorted({d for s, e in runs for d in (s.date(), (e - dt.timedelta(microseconds=1)).date())})
    out = []
    for day in days:
        first = dt.datetime.combine(day, dt.time())
        moments = sorted({first, *(s for s, _ in runs if first <= s < first + DAY)})
        counts = [(sum(s <= m < e for s, e in runs), m) for m in moments]
        peak = max(c for c, _ in counts)
        at = next(m for c, m in counts if c == peak)
        out.append((day, sum(first <= s < first + DAY for s, _ in runs), peak, at))
    return out


def test_peaks_over_midnight_and_odd_rows(spark):
    rng = random.Random(7)
    lengths = {"a": 215_000, "b": 3_600_000, "c": 86_400_000, "d": 1}
    texts = [("a", "215000.4"), ("a", "oops"), ("b", "3.6e6"), ("c", "86400000"), ("d", "0.6"), ("e", "0.4"), ("f", "86400001"), ("g", "1e300"), ("h", None)]
    start = dt.datetime(2024, 1, 30)
    plays = [(rng.choice([*lengths, *"efghx"]), start + dt.timedelta(seconds=rng.randrange(3 * 86_400))) for _ in range(400)]
    plays += [("c", start), ("a", start + DAY - dt.timedelta(seconds=215)), ("b", start + 9 * DAY - dt.timedelta(seconds=1))]
    rows = [(1, k, t.strftime("%Y-%m-%d %H:%M:%S")) for k, t in plays] + [(1, "a", "junk"), (1, None, "2024-01-30 00:00:00")]
    songs = spark.createDataFrame(texts, "track_id string, duration_ms string")
    got = peak_concurrent_plays(spark.createDataFrame(rows, "user_id bigint, track_id string, listen_time string"), songs)
    assert normalized(got.collect()) == normalized(_expected(plays, lengths))
