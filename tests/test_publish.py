"""Publication by date, reruns, backfills, the daily run and archiving."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import normalized
from pyspark.sql import functions as F

from melodata import jobs
from melodata.plans import daily
from melodata.sources import tables


def test_daily_run_audit_and_rerun(spark, sf001, tmp_path):
    users, songs, listens = (tables.read_users(spark, sf001), tables.read_songs(spark, sf001), tables.read_listens(spark, sf001))
    out = str(tmp_path / "run")
    audit = {r["stage"]: r["row_count"] for r in daily.daily_reports_run(spark, users, songs, listens, out).collect()}
    assert audit["streams"] == listens.count() and audit["users"] == users.count()
    assert audit["plays"] == jobs.plays_table(spark, sf001).count()
    assert audit["genre_kpis"] == jobs.genre_kpis_report(spark, sf001).count()
    first = normalized(daily.read_report(spark, out, "top_songs").collect())
    daily.daily_reports_run(spark, users, songs, listens, out)
    assert normalized(daily.read_report(spark, out, "top_songs").collect()) == first
    assert first == normalized(jobs.top_songs_report(spark, sf001).collect())


def test_daily_run_stops_without_genre_column(spark, sf001, tmp_path):
    songs = tables.read_songs(spark, sf001).drop("track_genre")
    out = str(tmp_path / "run")
    with pytest.raises(daily.InputNotReadyError):
        daily.daily_reports_run(spark, tables.read_users(spark, sf001), songs, tables.read_listens(spark, sf001), out)
    assert not os.path.exists(out)


def test_backfill_equals_full_run_for_range(spark, sf001):
    got = jobs.backfill_job(spark, sf001)
    full = jobs.genre_kpis_report(spark, sf001).where(F.col("date").between("2024-02-01", "2024-02-07"))
    assert normalized(got.collect()) == normalized(full.collect())


def test_republish_equals_full_top_songs(spark, sf001):
    assert normalized(jobs.republish_top_songs_job(spark, sf001).collect()) == normalized(
        jobs.top_songs_report(spark, sf001).collect()
    )


def _landed_without_known_tracks(spark):
    """Landing objects made up for the test, whose only play is of a track that the catalogue lacks."""
    files = [
        ("data/users/u.csv", "users", "user_id\n1\n"),
        ("data/songs/s.csv", "songs", "track_id,track_genre,duration_ms\nt,pop,60000\n"),
        ("data/streams/a.csv", "streams", "user_id,track_id,listen_time\n1,other,2024-02-01 10:00:00\n"),
    ]
    rows = [(p, d, dt.datetime(2024, 2, 2), len(b), bytearray(b.encode())) for p, d, b in files]
    return spark.createDataFrame(rows, "path string, dataset string, landed_at timestamp, n_bytes bigint, body binary")
