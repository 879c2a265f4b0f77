"""A hand-worked case: ties, NULLs, repeated keys and dirty values in a few made-up rows."""

from __future__ import annotations

import datetime as dt

from melodata.operators import kpis, plays, ranking

# Made-up catalogue and plays for the test.
SONGS = [
    ("A", "pop", "60000"),
    ("B", "pop2", "120000"),
    ("C", "pop", "180000"),
    ("D", "pop", "240000"),
    ("E", "120.5", "60000"),
    ("F", "", "oops"),
    ("G", "rock", "90000.0"),
    ("H", "jazz", "30000"),
    ("I", "80s", "60000"),
    ("J", "folk", None),
    ("K", "blues", "60000"),
    ("K", "soul", "60000"),
]
STREAMS = [
    (1, "A", "2024-06-25 08:00:00"),
    (1, "A", "2024-06-25 08:00:00"),
    (2, "B", "2024-06-25 09:00:00"),
    (2, "C", "6/25/2024 9:05"),
    (None, "D", "2024-06-25 10:00:00"),
    (1, "E", "2024-06-25 11:00:00"),
    (2, "F", "2024-06-25 12:00:00"),
    (1, "G", "2024-06-25 13:00:00"),
    (1, "H", "2024-06-25 14:00:00"),
    (1, "I", "2024-06-25 15:00:00"),
    (1, "J", "2024-06-25 23:59:59"),
    (1, "Z", "2024-06-25 16:00:00"),
    (1, None, "2024-06-25 17:00:00"),
    (3, "K", "6/26/2024 0:00"),
    (3, "A", "junk"),
]
D25, D26 = dt.date(2024, 6, 25), dt.date(2024, 6, 26)
EXPECTED_KPIS = {
    (None, "pop", 1, 1, 1.0, 1.0),
    (D25, "pop", 5, 2, 11.0, 2.2),
    (D25, "Unknown", 2, 2, 1.0, 1.0),
    (D25, "folk", 1, 1, None, None),
    (D25, "jazz", 1, 1, 0.5, 0.5),
    (D25, "rock", 1, 1, 1.5, 1.5),
    (D25, "s", 1, 1, 1.0, 1.0),
    (D26, "blues", 1, 1, 1.0, 1.0),
    (D26, "soul", 1, 1, 1.0, 1.0),
}


def _plays(spark):
    songs = spark.createDataFrame(SONGS, "track_id string, track_genre string, duration_ms string")
    listens = spark.createDataFrame(STREAMS, "user_id bigint, track_id string, listen_time string")
    return plays.build_plays(listens, songs)


def _round(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


def test_plays(spark):
    assert _plays(spark).count() == 14


def test_genre_kpis(spark):
    got = {_round(tuple(r)) for r in kpis.genre_kpis(_plays(spark)).collect()}
    assert got == EXPECTED_KPIS


def test_top_songs(spark):
    rows = ranking.sort_top_songs(ranking.top_songs(_plays(spark))).collect()
    assert len(rows) == 12
    pop = [r["track_id"] for r in rows if r["date"] == D25 and r["genre"] == "pop"]
    assert pop == ["A", "B", "C"]


def test_top_genres(spark):
    rows = ranking.sort_top_genres(ranking.top_genres(kpis.genre_kpis(_plays(spark)))).collect()
    assert len(rows) == 8
    day = [r["genre"] for r in rows if r["date"] == D25]
    assert day == ["pop", "Unknown", "folk", "jazz", "rock"]
