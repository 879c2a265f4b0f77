"""Payout shares, recaps and alerts against plain loops over small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

from conftest import normalized

from melodata.operators.alerts import genre_play_alerts
from melodata.operators.fans import artist_payout_shares, listener_recap

SONGS = [
    ("a", "Ann;Bob", "pop", "60000"), ("a", "Bob; Cid ", "rock", "90000"), ("b", "Ann", "pop1", None), ("c", None, "jazz", "30000"),
    ("d", "Dee", None, "oops"), ("d", "Dee", None, "oops"), ("e", "", "pop", "1000"),
]
ARTISTS = {"a": {"Ann", "Bob", "Cid"}, "b": {"Ann"}, "c": set(), "d": {"Dee"}, "e": set()}
GENRES = {"a": {"pop", "rock"}, "b": {"pop"}, "c": {"jazz"}, "d": {"Unknown"}, "e": {"pop"}}
MINUTES = {"a": 1.5, "b": None, "c": 0.5, "d": None, "e": 1 / 60}


def _rows(spark):
    rng = random.Random(5)
    plays = [
        (rng.choice([None, 1, 2, 3, 4, 5]), rng.choice(["a", "b", "c", "d", "e", "x", None]), f"2024-0{rng.randrange(1, 4)}-03 10:00:0{rng.randrange(4)}")
        for _ in range(250)
    ]
    plays += [(6, "c", "2024-01-01 00:00:00"), (1, "a", "junk")]
    frame = spark.createDataFrame(plays, "user_id bigint, track_id string, listen_time string")
    songs = spark.createDataFrame(SONGS, "track_id string, artists string, track_genre string, duration_ms string")
    known = {p for p in plays if None not in p and p[2] != "junk" and p[1] in ARTISTS}
    return frame, songs, known


def test_payout_shares(spark):
    listens, songs, known = _rows(spark)
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for month in ("01", "02", "03"):
        plays = [p for p in known if p[2][5:7] == month and ARTISTS[p[1]]]
        own = Counter(u for u, _, _ in plays)
        for user, track, _ in plays:
            for artist in ARTISTS[track]:
                row = want[dt.date(2024, int(month), 1), artist]
                row[0] += 1
                row[1] += 1 / len(ARTISTS[track]) / len(plays)
                row[2] += 1 / len(ARTISTS[track]) / own[user] / len(own)
    got = artist_payout_shares(listens, songs).collect()
    assert normalized(got) == normalized([(*k, *v) for k, v in want.items()])


def test_recap(spark):
    listens, songs, known = _rows(spark)

    def best(user, names):
        counts = Counter(x for u, t, _ in known if u == user for x in names(t))
        return min(counts, key=lambda x: (-counts[x], x)) if counts else None

    want = []
    for user in {u for u, _, _ in known}:
        tracks = [t for u, t, _ in known if u == user]
        minutes = [MINUTES[t] for t in tracks if MINUTES[t] is not None]
        artist = best(user, ARTISTS.get)
        fans = Counter(u for u, t, _ in known if artist in ARTISTS[t])
        place = (1 + sum(n > fans[user] for n in fans.values()), len(fans)) if artist else (None, None)
        row = (user, len(tracks), len(set(tracks)), sum(minutes) if minutes else None)
        want.append((*row, best(user, lambda t: {t}), best(user, GENRES.get), artist, *place))
    assert normalized(listener_recap(listens, songs).collect()) == normalized(want)


def test_alerts_also_on_days_without_plays(spark):
    rng = random.Random(2)
    first, rows = dt.date(2024, 1, 1), []
    for genre, start, days in (("pop", 0, 70), ("rock", 20, 35), ("late", 60, 5)):
        for d in range(start, start + days):
            if rng.random() < 0.95:
                rows.append((first + dt.timedelta(d), genre, rng.choice([10, 11, 12, 13, 60])))
    want = []
    counts = {(g, d): n for d, g, n in rows}
    last = max(d for d, _, _ in rows)
    for genre in ("pop", "rock", "late"):
        day = min(d for d, g, _ in rows if g == genre) + dt.timedelta(28)
        while day <= last:
            history = [counts.get((genre, day - dt.timedelta(k)), 0) for k in range(1, 29)]
            middle = statistics.median(history)
            spread = max(1.0, statistics.median(abs(n - middle) for n in history))
            if abs(counts.get((genre, day), 0) - middle) > 4 * spread:
                want.append((day, genre, counts.get((genre, day), 0), middle, spread))
            day += dt.timedelta(1)
    kpis = spark.createDataFrame([*rows, (None, "pop", 5)], "date date, genre string, listen_count bigint")
    assert want and normalized(genre_play_alerts(kpis).collect()) == normalized(want)
