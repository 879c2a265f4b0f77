"""Erasing listeners from landed files. All listeners, plays and files here are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from melodata.plans import erasure
from melodata.sources import landing

SINCE = dt.date(2024, 1, 15)
FILES = {
    # Listener 1 is active, 2 and 3 are not, 4 is only known from a profile.
    "data/streams/a.csv": b"\xef\xbb\xbfuser_id,track_id,listen_time\r\n1,A,2024-01-20 10:00:00\r\n\r\n2,B,2024-01-02 10:00:00\r\n"
    b'NA,"C\r\nx",2024-01-02 10:00:00\r\n2,"D\r\n\r\n""y""",2024-01-03 10:00:00\r\n1,E,2024-01-01 00:00:00',
    "data/streams/deep/_b.csv": b"Track_ID,USER_ID,listen_time\nA,3,soon\nA,x,2024-01-20 10:00:00\nA\nB,3,2024-01-14 23:59:59",
    "data/streams/no_ids.csv": b"track_id,listen_time\nA,2024-01-02 10:00:00\n",
    "data/streams/broken.csv": b'user_id,track_id\n2,"open\n',
    "data/streams/notes.txt": b"user_id\n2\n",
    "data/streams/nothing.csv": b"",
    "data/users/u.csv": b"user_id,user_name\n1,Ann\n2,Bo\n3,\xc3\x89va\n4,Di\n4,Di\n",
    "data/songs/s.csv": b"track_id,user_id\nA,2\n",
}
AFTER = FILES | {
    "data/streams/a.csv": b"\xef\xbb\xbfuser_id,track_id,listen_time\r\n1,A,2024-01-20 10:00:00\r\n\r\n"
    b'NA,"C\r\nx",2024-01-02 10:00:00\r\n1,E,2024-01-01 00:00:00',
    "data/streams/deep/_b.csv": b"Track_ID,USER_ID,listen_time\nA,x,2024-01-20 10:00:00\nA\n",
    "data/users/u.csv": b"user_id,user_name\n1,Ann\n",
}
REMOVED = {"data/streams/a.csv": (2, 3), "data/streams/deep/_b.csv": (2, 2), "data/streams/no_ids.csv": (0, 1), "data/users/u.csv": (4, 1)}


def _land(root):
    for path, body in FILES.items():
        os.makedirs(os.path.dirname(root / path), exist_ok=True)
        (root / path).write_bytes(body)


def _stage(spark, out):
    now = dt.datetime(2024, 2, 1)
    rows = [(p, p.split("/")[1], now, len(b), bytearray(b)) for p, b in FILES.items()]
    objects = spark.createDataFrame(rows, "path string, dataset string, landed_at timestamp, n_bytes bigint, body binary")
    for dataset in erasure.DATASETS:
        landing.write_staged(spark, objects, dataset, str(out / "staged" / dataset))


def _staged_ids(spark, out, dataset):
    return sorted(str(r.user_id) for r in spark.read.parquet(str(out / "staged" / dataset)).collect())


def test_rows_of_inactive_listeners_go_and_all_other_bytes_stay(spark, tmp_path):
    root, out = tmp_path / "files", tmp_path / "out"
    _land(root)
    _stage(spark, out)
    searched = {p for p in FILES if "songs" not in p}
    for counts in (REMOVED, {p: (0, kept) for p, (_, kept) in REMOVED.items()}):
        got = {r.path: r for r in erasure.erase_inactive_listeners(spark, f"file://{root}", str(out), SINCE).collect()}
        assert {p: (root / p).read_bytes() for p in FILES} == AFTER
        assert set(got) == searched
        assert {p: (r.n_removed, r.n_kept) for p, r in got.items()} == {p: counts.get(p, (None, None)) for p in searched}
        assert {p: r.new_bytes for p, r in got.items()} == {p: len(AFTER[p]) for p in searched}
        assert _staged_ids(spark, out, "users") == ["1"]
        assert _staged_ids(spark, out, "streams") == ["1", "1", "None", "None", "None", "None"]
    left = {(r.path, r.status) for r in spark.read.parquet(str(out / "not_searched")).collect()}
    assert left == {("data/streams/broken.csv", "malformed"), ("data/streams/notes.txt", "ignored"), ("data/streams/nothing.csv", "empty")}


def test_a_staged_table_lost_by_a_stop_is_restored(spark, tmp_path):
    root, out = tmp_path / "files", tmp_path / "out"
    _land(root)
    _stage(spark, out)
    erasure.erase_inactive_listeners(spark, f"file://{root}", str(out), SINCE)
    # What a run leaves that stops while it replaces the table: the copy is complete, the table is not.
    os.rename(out / "staged" / "streams", out / "lost")
    erasure.erase_inactive_listeners(spark, f"file://{root}", str(out), SINCE)
    assert _staged_ids(spark, out, "streams") == ["1", "1", "None", "None", "None", "None"]


def test_no_files(spark, tmp_path):
    assert erasure.erase_inactive_listeners(spark, f"file://{tmp_path}", str(tmp_path / "out"), SINCE).count() == 0
