"""Landing CSV objects: file verdicts, header drift, quoting, NA tokens and staging.

Every body below is made up for the test; some are corrupted on purpose.
"""

from __future__ import annotations

import datetime as dt

from melodata.sources import landing

H = "user_id,track_id,listen_time\n"
STREAM_COLUMNS = landing.STAGED_COLUMNS["streams"]


def parse(text: bytes | str):
    """Verdict and rows of a body, with the fields in the order of the staged streams columns."""
    status, header, rows = landing.read_body(text.encode("utf-8") if isinstance(text, str) else text)
    named = [dict(zip(header, r)) for r in rows]
    return status, [[r.get(c) for c in STREAM_COLUMNS] for r in named]


def test_plain_file():
    status, rows = parse(H + "1,A,2024-01-01 00:00:00\n2,B,2024-01-02 00:00:00\n")
    assert status == "accepted"
    assert rows == [["1", "A", "2024-01-01 00:00:00", None], ["2", "B", "2024-01-02 00:00:00", None]]


def test_shuffled_and_case_drifting_header_aligns_by_name():
    status, rows = parse("TRACK_ID,Listen_Time,User_ID\nA,t1,7\n")
    assert status == "accepted" and rows == [["7", "A", "t1", None]]


def test_missing_and_extra_columns():
    assert parse("user_id,track_id\n1,A\n")[1] == [["1", "A", None, None]]
    assert parse("device,user_id,track_id,listen_time\nweb,1,A,t\n")[1] == [["1", "A", "t", "web"]]


def test_quoted_fields_keep_commas_quotes_and_newlines():
    status, rows = parse(H + '1,A,"a, ""b""\nc"\n')
    assert status == "accepted" and rows == [["1", "A", 'a, "b"\nc', None]]


def test_na_tokens_become_null():
    status, rows = parse(H + "NA,null,None\nN/A,#N/A,nan\n")
    assert rows == [[None, None, None, None], [None, None, None, None]]


def test_bom_and_crlf():
    status, rows = parse("﻿user_id,track_id,listen_time\r\n1,A,t\r\n\r\n2,B,u\r\n".encode("utf-8"))
    assert status == "accepted" and rows == [["1", "A", "t", None], ["2", "B", "u", None]]


def test_short_rows_are_padded_long_rows_reject_the_file():
    assert parse(H + "1,A\n") == ("accepted", [["1", "A", None, None]])
    assert parse(H + "1,A,t\n2,B,u,extra\n") == ("malformed", [])


def test_long_fields_are_read():
    status, rows = parse(H + f"1,{'A' * 140_000},t\n")
    assert status == "accepted" and len(rows[0][1]) == 140_000


def test_open_quotes_reject_the_file():
    long_rest = "2,B,u\n" * 30_000
    assert parse(H + '1,"A,t\n' + long_rest) == ("malformed", [])
    assert parse(H + '1,"A"x,"t\n' + long_rest) == ("malformed", [])
    assert parse(H + '1,A,"') == ("malformed", [])
    assert parse(H + '1,"A"x,t\n') == ("accepted", [["1", "Ax", "t", None]])


def test_rejections():
    assert parse(b"") == ("empty", [])
    assert parse(H.encode() + b"1,A,\xff\xfe\n") == ("unreadable", [])
    assert parse("user_id,USER_ID,track_id\n1,1,A\n") == ("malformed", [])
    assert parse(H + '1,A,"open\n') == ("malformed", [])


def test_header_only_file_is_accepted_with_no_rows():
    assert parse(H) == ("accepted", [])


def _landing_frame(spark):
    now = dt.datetime(2024, 1, 2)
    objects = [
        ("data/streams/plain.csv", H + "1,A,2024-01-01 00:00:00\n"),
        ("data/streams/sub/nested.csv", H + "2,B,2024-01-01 00:00:00\n"),
        ("data/streams/long.csv", H + "1,A,t\n2,B,u,v\n"),
        ("data/streams/empty.csv", ""),
        ("data/streams/notes.txt", H + "3,C,t\n"),
        ("data/streams/UPPER.CSV", H + "3,C,t\n"),
        ("data/users/u.csv", "user_id,user_age,created_at\n5,x,2020-13-01\n6,30,2020-01-02\n"),
    ]
    rows = [
        (p, p.split("/")[1], now, len(b.encode()), bytearray(b.encode())) for p, b in objects
    ]
    return spark.createDataFrame(
        rows, "path string, dataset string, landed_at timestamp, n_bytes bigint, body binary"
    )


def test_file_report_and_staging(spark):
    objects = _landing_frame(spark)
    report = {r["path"]: (r["status"], r["n_rows"]) for r in landing.landing_file_report(objects).collect()}
    assert report["data/streams/plain.csv"] == ("accepted", 1)
    assert report["data/streams/sub/nested.csv"] == ("accepted", 1)
    assert report["data/streams/long.csv"] == ("malformed", 0)
    assert report["data/streams/empty.csv"] == ("empty", 0)
    assert report["data/streams/notes.txt"] == ("ignored", 0)
    assert report["data/streams/UPPER.CSV"] == ("ignored", 0)
    staged = landing.stage_dataset(objects, "streams")
    assert sorted((r["user_id"], r["source_path"]) for r in staged.collect()) == [
        (1, "data/streams/plain.csv"),
        (2, "data/streams/sub/nested.csv"),
    ]
    users = {r["user_id"]: r for r in landing.stage_dataset(objects, "users").collect()}
    assert users[5]["user_age"] is None and users[5]["created_at"] is None
    assert users[6]["user_age"] == 30 and users[6]["created_at"] == dt.date(2020, 1, 2)


def test_manifest_and_readiness(spark):
    objects = _landing_frame(spark)
    manifest = {r["path"] for r in landing.landing_manifest(objects).collect()}
    assert "data/streams/empty.csv" in manifest and "data/streams/notes.txt" not in manifest
    ready = {r["dataset"]: (r["n_files"], r["ready"]) for r in landing.dataset_readiness(objects).collect()}
    assert ready == {"users": (1, True), "songs": (0, False), "streams": (4, True)}


def test_staging_leaves_old_table_when_nothing_is_valid(spark, tmp_path):
    objects = _landing_frame(spark)
    target = str(tmp_path / "songs")
    spark.createDataFrame([("old",)], "track_id string").write.parquet(target)
    landing.write_staged(spark, objects, "songs", target)
    assert [r["track_id"] for r in spark.read.parquet(target).collect()] == ["old"]


def test_merged_tables_keep_every_column(spark, tmp_path):
    now = dt.datetime(2024, 1, 2)
    objects = [
        ("data/streams/b.csv", "Tempo,TRACK_ID,user_id\n90,A,1\nNA,B\n"),
        ("data/streams/a.csv", "user_id,Device,plan x\n2,web,\n"),
        ("data/streams/_c.csv", "plan x,,tempo\n"),
        ("data/streams/d.csv", "user_id,other\n1,2,3\n"),
        ("data/users/u.csv", "name\nAda\n"),
        ("data/songs/s.txt", "track_id\nA\n"),
    ]
    rows = [(p, p.split("/")[1], now, len(b), bytearray(b.encode())) for p, b in objects]
    landed = spark.createDataFrame(rows, "path string, dataset string, landed_at timestamp, n_bytes bigint, body binary")
    got = landing.merge_all_columns(landed, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("streams", "", 5, 1, 3, 0),
        ("streams", "device", 7, 1, 3, 1),
        ("streams", "listen_time", 3, 0, 3, 0),
        ("streams", "plan x", 4, 2, 3, 0),
        ("streams", "tempo", 6, 2, 3, 1),
        ("streams", "track_id", 2, 1, 3, 2),
        ("streams", "user_id", 1, 2, 3, 2),
        ("users", "name", 2, 1, 1, 1),
        ("users", "user_id", 1, 0, 1, 0),
    ]
    stored = spark.read.parquet(str(tmp_path / "streams"))
    assert stored.columns == ["user_id", "track_id", "listen_time", "plan x", "", "tempo", "device"]
    assert sorted((r["user_id"] or "", r["track_id"], r["tempo"]) for r in stored.collect()) == [
        ("", "B", None),
        ("1", "A", "90"),
        ("2", None, None),
    ]


def test_rows_are_checked_and_repeats_set_aside(spark, tmp_path):
    songs, plays = "track_id,track_genre\nA,pop\n,x\nA,pop\n", "1,A,2024-01-01 00:00:00\n2,A,junk\n3,Z,2024-01-01 00:00:00\n,A,t\n"
    objects = [
        ("data/songs/s.csv", 1, songs),
        ("data/streams/b.csv", 2, H + plays + "4,A,2024-01-01 00:00:00\n"),
        ("data/streams/z.csv", 1, H + plays),
        ("data/streams/head.csv", 1, H),
        ("data/streams/bad.csv", 1, H + "1,A,t,x\n"),
    ]
    rows = [(p, p.split("/")[1], dt.datetime(2024, 1, day), len(b), bytearray(b.encode())) for p, day, b in objects]
    landed = spark.createDataFrame(rows, "path string, dataset string, landed_at timestamp, n_bytes bigint, body binary")
    got = {r["path"].split("/")[-1]: tuple(r)[2:] for r in landing.validate_landing(landed, str(tmp_path)).collect()}
    assert got == {
        "s.csv": (3, 1, 0, 0, 1, 1),
        "b.csv": (5, 1, 1, 1, 1, 1),
        "z.csv": (4, 1, 1, 1, 0, 1),
        "head.csv": (0, 0, 0, 0, 0, 0),
    }
    assert sorted(r["user_id"] for r in spark.read.parquet(str(tmp_path / "valid/streams")).collect()) == [1, 4]
    assert spark.read.parquet(str(tmp_path / "rejected/streams")).count() == 7
