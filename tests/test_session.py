"""How rows are shared out among tasks, and what written tables leave on disk."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from melodata.llm.joins import saved
from melodata.operators.plays import build_plays
from melodata.session import DROP_SHUFFLES, TASK_SHARES, shuffles_dropped
from melodata.sources import tables


def test_reading_plays_bounds_the_rows_of_a_task(spark, sf001):
    session = spark.newSession()
    tables.read_listens(session, sf001)
    assert {key: session.conf.get(key) for key in TASK_SHARES} == TASK_SHARES


def test_sizes_set_by_the_session_stay(spark, sf001):
    session = spark.newSession()
    own = {key: "3m" for key in TASK_SHARES}
    for key, size in own.items():
        session.conf.set(key, size)
    tables.read_listens(session, sf001)
    assert {key: session.conf.get(key) for key in TASK_SHARES} == own


def _shuffle_files(folder):
    return {path.name for path in folder.rglob("shuffle_*.data")}


def test_written_tables_leave_no_shuffle_files(spark):
    disks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    folders = [Path(x) for x in disks]
    before = set().union(*map(_shuffle_files, folders))
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    table = saved(rows, "counts")
    left = None
    for _ in range(50):  # Spark removes the files shortly after the query's end
        left = set().union(*map(_shuffle_files, folders)) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left and table.count() == 7


def test_setting_for_shuffle_files_is_put_back(spark):
    session = spark.newSession()
    for own in ("false", "true"):
        session.conf.set(DROP_SHUFFLES, own)
        with shuffles_dropped(session):
            assert session.conf.get(DROP_SHUFFLES) == "true"
        assert session.conf.get(DROP_SHUFFLES) == own


def test_rows_of_one_row_group_are_dealt_over_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 100, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    session.range(5000).selectExpr("id AS user_id", "'t' AS track_id").coalesce(1).write.parquet(f"{tmp_path}/listens.parquet")
    plays = tables.read_listens(session, str(tmp_path))
    sizes = plays.groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert sizes[0] == 5000 and sizes[1] < 200
    assert plays.select("user_id").distinct().count() == 5000


def test_plays_of_a_hit_track_are_joined_in_several_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large catalogue
    rows = 4_000_000
    track = "if(id % 20 > 0, 'hit', concat('t', id % 1000)) AS track_id"
    session.range(rows).selectExpr("xxhash64(id) AS user_id", track, "'2024-01-01 10:00:00' AS listen_time").write.parquet(f"{tmp_path}/listens.parquet")
    songs = session.range(1000).selectExpr("if(id = 1, 'hit', concat('t', id)) AS track_id", "'pop' AS track_genre", "'1000' AS duration_ms")
    plays = build_plays(tables.read_listens(session, str(tmp_path)), songs)
    sizes = plays.groupBy(F.spark_partition_id()).agg(F.count("user_id").alias("n"))
    total, most = sizes.agg(F.sum("n"), F.max("n")).first()
    assert total == rows and most < rows * 2 / 3
