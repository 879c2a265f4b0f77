"""Figures that are added up file by file against the same figures over all plays."""

from __future__ import annotations
from melodata.streaming import running


def test_a_repeated_batch_counts_once(spark, tmp_path):
    songs = spark.createDataFrame([("t", "pop", "1")], "track_id string, track_genre string, duration_ms string")
    plays = spark.createDataFrame([(1, "t", "2024-02-01 10:00:00")], "user_id bigint, track_id string, listen_time string")
    for batch in (0, 0, 1):
        running.write_delta(running.track_counts(songs)(plays), str(tmp_path), batch)
    assert [r["listen_count"] for r in running.top_songs(spark, str(tmp_path)).collect()] == [2]
