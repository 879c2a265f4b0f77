"""Erasing listeners who stopped playing from landed CSV files and from the staged tables.

Spark finds the listeners and the values by which each file names them. Each file that holds some is then written again
without their rows. As rows are found by value and not by number, a repeated task changes nothing more.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import posixpath
import sys
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodata.functions import integer_value, listen_date
from melodata.session import run_folder
from melodata.sinks.archive import filesystem_uri
from melodata.sources import folder, landing

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DATASETS = ("users", "streams")
# New versions of files are written here, below the root but outside the landing prefix, and then moved into place.
UNFINISHED = ".unfinished"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def without_rows(body: bytes, column: str, values: set[str]) -> bytes:
    """An accepted CSV body without the data rows that have one of the ``values`` in a column.

    A row goes with its line end and any quoted line breaks. All other bytes stay, blank lines included.
    """
    mark = BYTE_ORDER_MARK if body.startswith(BYTE_ORDER_MARK) else b""
    lines = list(io.StringIO(body[len(mark):].decode("utf-8"), newline=""))
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(lines)
    kept, place, start = [], None, 0
    for fields in reader:
        if fields and place is None:
            names = [name.lower() for name in fields]
            if column not in names:
                return body
            place = names.index(column)
        elif fields and place < len(fields) and fields[place] in values:
            start = reader.line_num
            continue
        kept += lines[start : reader.line_num]
        start = reader.line_num
    return mark + "".join(kept).encode("utf-8")


def _rewriter(root: str):
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = pafs.FileSystem.from_uri(root)
        for batch in batches:
            for path, values in zip(batch["path"], batch["named"], strict=True):
                target = posixpath.join(base, path)
                with fs.open_input_stream(target) as f:
                    body = f.read()
                left = without_rows(body, "user_id", set(values))
                if left != body:
                    new = posixpath.join(base, UNFINISHED, uuid.uuid4().hex)
                    fs.create_dir(posixpath.dirname(new), recursive=True)
                    with fs.open_output_stream(new) as out:
                        out.write(left)
                    fs.move(new, target)
                yield pd.DataFrame({"path": [path], "size": [len(left)]})

    return rewrite


def inactive_listeners(parsed: DataFrame, since: dt.date) -> DataFrame:
    """(user_id) of all listeners in accepted users and streams files who have no play dated ``since`` or later."""
    plays = landing.data_rows(parsed, "streams").select(
        integer_value(landing.field("user_id"), "bigint").alias("user_id"),
        F.coalesce(listen_date(landing.field("listen_time")) >= F.lit(since), F.lit(False)).alias("active"),
    )
    users = landing.data_rows(parsed, "users").select(integer_value(landing.field("user_id"), "bigint"), F.lit(False))
    known = plays.union(users).where("user_id IS NOT NULL")
    return known.groupBy("user_id").agg(F.bool_or("active").alias("active")).where("NOT active").select("user_id")


def _has_table(path: str) -> bool:
    """Whether a finished write has left a table at ``path``."""
    fs, base = pafs.FileSystem.from_uri(filesystem_uri(path))
    return fs.get_file_info(posixpath.join(base, "_SUCCESS")).type == pafs.FileType.File


def _erase_staged(spark: SparkSession, staged: str, copy: str, gone: DataFrame) -> None:
    """Replace a staged table by its rows of other listeners.

    The rows are first written to ``copy``. If a run stops while it replaces the table, the next one restores it from there.
    """
    if not _has_table(staged):
        if not _has_table(copy):
            return
        spark.read.parquet(copy).write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).join(gone, "user_id", "left_anti").write.mode("overwrite").parquet(copy)
    rows = spark.read.parquet(copy)
    rows.select(*spark.read.parquet(staged).columns).write.mode("overwrite").parquet(staged)


def erase_inactive_listeners(
    spark: SparkSession, root: str, output_root: str, since: dt.date, source_prefix: str = "data/"
) -> DataFrame:
    """Erase all listeners without a play dated ``since`` or later from landed files and the staged users and streams.

    ``root`` is a URI; files lie at ``source_prefix``/dataset/... below it, staged tables at ``output_root``/staged. Returns a row
    per users or streams file: ``path``, ``dataset``, the data rows ``n_removed`` and ``n_kept``, and its size ``new_bytes``. Files that
    aren't accepted as CSV can't be searched: they stay as they are, with NULL counts, and ``output_root``/not_searched lists them
    with the reason. Rows without a readable user_id stay. A second run removes nothing.

    A file is replaced only by a complete new version. Files are changed last, so a run that stopped is completed by the next one.
    Tables written on the way lie in the checkpoint folder and hold erased rows until that is cleared.
    """
    out = run_folder(spark, "erasure")
    listing = folder.list_landing_folder(spark, root, source_prefix).where(F.col("dataset").isin(*DATASETS))
    landing.parse_landing(folder.with_bodies(listing, root)).write.parquet(posixpath.join(out, "parsed"))
    parsed = spark.read.parquet(posixpath.join(out, "parsed"))
    inactive_listeners(parsed, since).write.parquet(posixpath.join(out, "gone"))
    gone = spark.read.parquet(posixpath.join(out, "gone"))

    files = landing.file_verdicts(parsed)
    searched = F.col("status") == landing.ACCEPTED
    files.where(~searched).select("path", "dataset", "status").write.mode("overwrite").parquet(posixpath.join(output_root, "not_searched"))
    for dataset in DATASETS:
        _erase_staged(spark, posixpath.join(output_root, "staged", dataset), posixpath.join(output_root, "erasure", dataset), gone)

    rows = parsed.where(searched & (F.col("row_no") > 0)).select("path", landing.field("user_id").alias("name"))
    named = rows.where("name IS NOT NULL").groupBy("path", "name").agg(F.count(F.lit(1)).alias("n"))
    found = named.withColumn("user_id", integer_value(F.col("name"), "bigint")).join(gone, "user_id")
    # One file names no more listeners than it has rows, and a task holds a whole file anyway.
    found.groupBy("path").agg(F.sum("n").alias("n"), F.collect_list("name").alias("named")).write.parquet(posixpath.join(out, "found"))
    changes = spark.read.parquet(posixpath.join(out, "found"))
    spread = changes.select("path", "named").repartition(spark.sparkContext.defaultParallelism, "path")
    spread.mapInPandas(_rewriter(root), "path string, size bigint").write.parquet(posixpath.join(out, "sizes"))

    removed = F.when(searched, F.coalesce("n", F.lit(0)))
    report = files.join(listing.select("path", "n_bytes"), "path").join(changes.select("path", "n"), "path", "left")
    return report.join(spark.read.parquet(posixpath.join(out, "sizes")), "path", "left").select(
        "path",
        "dataset",
        removed.alias("n_removed"),
        (F.col("n_rows") - removed).alias("n_kept"),
        F.coalesce("size", "n_bytes").alias("new_bytes"),
    )
