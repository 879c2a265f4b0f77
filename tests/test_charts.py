"""Weekly chart, next tracks and heard shares on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from melodata.operators import charts

LISTENS = "user_id bigint, track_id string, listen_time string"
SONGS = "track_id string, duration_ms string"


def _listens(spark, *rows):
    return spark.createDataFrame([(u, t, time and f"2024-01-{time}") for u, t, time in rows], LISTENS)


def test_chart_counts_a_play_once_and_knows_last_week(spark):
    songs = spark.createDataFrame([("a", None), ("a", None), ("b", None)], SONGS)
    listens = _listens(
        spark,
        (1, "a", "01 10:00:00"), (1, "a", "01 10:00:00"), (2, "b", "07 10:00:00"), (2, "x", "07 10:00:00"),
        (1, "b", "08 10:00:00"), (1, "a", "22 10:00:00"), (1, "a", None),
    )
    got = {tuple(r) for r in charts.weekly_track_chart(listens, songs).collect()}
    first, second, last = (dt.date(2024, 1, d) for d in (1, 8, 22))
    assert got == {
        (first, 1, "a", 2, None, 1, 1),
        (first, 2, "b", 1, None, 2, 1),
        (second, 1, "b", 1, 2, 1, 2),
        (last, 1, "a", 1, None, 1, 2),
    }


def test_next_tracks_need_another_track_within_half_an_hour(spark):
    listens = _listens(
        spark,
        (1, "a", "01 10:00:00"), (1, "a", "01 10:00:00"), (1, "b", "01 10:30:00"), (1, "c", "01 11:00:01"),
        (2, "a", "01 10:00:00"), (2, "c", "01 10:05:00"), (2, "c", "01 10:06:00"), (None, "a", "01 10:00:00"),
    )
    got = [tuple(r) for r in charts.next_track_transitions(listens).orderBy("track_id", "rank").collect()]
    assert got == [("a", 1, "b", 1, 0.5), ("a", 2, "c", 1, 0.5)]


def test_heard_minutes_end_with_the_next_play(spark):
    songs = spark.createDataFrame([("a", "120000"), ("a", "240000"), ("b", "oops"), ("c", "60000")], SONGS)
    listens = _listens(
        spark,
        (1, "a", "01 10:00:00"), (1, "a", "01 10:00:00"), (1, "c", "01 10:00:00"), (1, None, "01 10:01:00"),
        (1, "a", "01 11:00:00"), (None, "a", "01 10:00:00"),
    )
    got = {r["track_id"]: tuple(r)[1:] for r in charts.track_skip_rates(listens, songs).collect()}
    assert set(got) == {"a", "c"}
    assert got["a"] == pytest.approx((2, 1, 5.0, 5 / 8))
    assert got["c"] == pytest.approx((1, 0, 1.0, 1.0))
