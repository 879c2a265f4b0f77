"""Landing CSV objects: manifest, readiness, file verdicts and staging merged by column name.

Landing objects arrive as rows of (path, dataset, landed_at, n_bytes, body). Each
file carries its own header, so columns drift from file to file: names change case,
move, go missing or gain extras. A single Spark CSV scan would map columns by
position, so each body is parsed on the executors by ``mapInPandas`` with the
standard-library CSV reader and emitted as rows that carry their file's header.
Spark then matches fields to columns by lower-cased name, types and writes them.

A file is rejected whole, never row by row: zero bytes (``empty``), invalid UTF-8
(``unreadable``), header names that collide after lower-casing, a row with more
fields than the header, or a quote left open (``malformed``).
"""

from __future__ import annotations

import csv
import io
import posixpath
import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from melodata.functions import integer_value, listen_date

CSV_SUFFIX = ".csv"
DATASETS = ("users", "songs", "streams")

# Field values read as NULL.
NA_TOKENS = frozenset(
    ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "#N/A", "#NA", "<NA>"]
)

ACCEPTED, IGNORED, EMPTY, MALFORMED, UNREADABLE = (
    "accepted",
    "ignored",
    "empty",
    "malformed",
    "unreadable",
)

# Declared staged columns per dataset, in output order (source_path is added last).
STAGED_COLUMNS = {
    "streams": ("user_id", "track_id", "listen_time", "device"),
    "users": ("user_id", "user_name", "user_age", "user_country", "created_at"),
    "songs": (
        "track_id",
        "artists",
        "album_name",
        "track_name",
        "popularity",
        "duration_ms",
        "explicit",
        "track_genre",
    ),
}

# Columns that a merged table has even if no file carries them.
REQUIRED_COLUMNS = {"users": ("user_id",), "songs": ("track_id",), "streams": ("user_id", "track_id", "listen_time")}

# Rows emitted per pandas batch while exploding one file, bounding executor memory.
ROWS_PER_BATCH = 20_000
_LAST_LINE = "end of file"

# The parser runs in executor Python workers; shipping this module's functions by
# value means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_csv_path(path):
    """Keys ending in '.csv', case-sensitively ('.CSV' and '.txt' are not CSV input)."""
    return path.endswith(CSV_SUFFIX)


def landing_manifest(landing: DataFrame) -> DataFrame:
    """Every landing object a daily run takes as CSV input, zero-byte and '_'-prefixed names included."""
    return landing.where(is_csv_path(F.col("path"))).select("path", "dataset", "n_bytes", "landed_at")


def dataset_readiness(landing: DataFrame, datasets: Sequence[str] = DATASETS) -> DataFrame:
    """One row per expected dataset: its CSV object count and whether the run may proceed."""
    spark = landing.sparkSession
    expected = spark.createDataFrame([(d,) for d in datasets], "dataset string")
    counts = landing_manifest(landing).groupBy("dataset").agg(F.count(F.lit(1)).alias("n_files"))
    return expected.join(counts, "dataset", "left").select(
        "dataset",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        (F.coalesce("n_files", F.lit(0)) > 0).alias("ready"),
    )


def _records(text: str) -> list[list[str]] | None:
    """Non-blank CSV records of a decoded body; None if a quote is left open.

    A last line is added to the text. If it doesn't come back as a record of its own, an open quote
    has swallowed it. Fields may be of any length, and text after a closing quote belongs to the field.
    """
    csv.field_size_limit(sys.maxsize)
    rows = list(csv.reader(io.StringIO(f"{text}\n{_LAST_LINE}", newline="")))
    return [r for r in rows[:-1] if r] if rows[-1] == [_LAST_LINE] else None


def read_body(body: bytes | None) -> tuple[str, list[str], list[list[str | None]]]:
    """Verdict, lower-cased header and data rows of one CSV body; a rejected file has neither header nor rows.

    Rows hold the fields in header order, with NULL for NA tokens. A short row lacks the last fields.
    """
    if body is None or len(body) == 0:
        return EMPTY, [], []
    try:
        text = bytes(body).decode("utf-8-sig")
    except UnicodeDecodeError:
        return UNREADABLE, [], []
    records = _records(text)
    if records is None:
        return MALFORMED, [], []
    if not records:
        return ACCEPTED, [], []
    header = [name.lower() for name in records[0]]
    if len(set(header)) != len(header) or any(len(r) > len(header) for r in records):
        return MALFORMED, [], []
    return ACCEPTED, header, [[None if f in NA_TOKENS else f for f in r] for r in records[1:]]


PARSED = (
    "path string, dataset string, landed_at timestamp, status string, n_rows bigint, row_no bigint, "
    "header array<string>, fields array<string>"
)


def _explode_files(with_rows: bool):
    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, dataset, landed_at, body in zip(
                batch["path"], batch["dataset"], batch["landed_at"], batch["body"], strict=True
            ):
                status, header, rows = read_body(body) if is_csv_path(path) else (IGNORED, [], [])
                # One summary row per file (row_no 0), then its data rows from 1.
                numbered = [(len(rows), 0, header, None)]
                numbered += [(None, i, header, r) for i, r in enumerate(rows, 1)] if with_rows else []
                for start in range(0, len(numbered), ROWS_PER_BATCH):
                    chunk = pd.DataFrame(numbered[start : start + ROWS_PER_BATCH], columns=["n_rows", "row_no", "header", "fields"])
                    file = chunk.assign(path=path, dataset=dataset, landed_at=landed_at, status=status)
                    yield file.astype({"n_rows": "Int64"})

    return explode


def parse_landing(landing: DataFrame, with_rows: bool = True) -> DataFrame:
    """Per landing object a summary row (row_no 0: status, n_rows, header) and its data rows with all their fields.

    Files are spread over tasks by Spark; each task parses its files one at a time
    and emits rows in bounded batches. Save the result before using it twice, so that each file is read once.
    """
    return landing.select("path", "dataset", "landed_at", "body").mapInPandas(_explode_files(with_rows), PARSED)


def file_verdicts(parsed: DataFrame) -> DataFrame:
    """(path, dataset, status, n_rows) per landing object from a parsed frame."""
    return parsed.where(F.col("row_no") == 0).select("path", "dataset", "status", "n_rows")


def landing_file_report(landing: DataFrame) -> DataFrame:
    """Classify every landing object as accepted, ignored, empty, malformed or unreadable."""
    return file_verdicts(parse_landing(landing, with_rows=False))


def field(name: str) -> Column:
    """The field of a parsed data row under a lower-cased column name, NULL if its file lacks the column."""
    return F.get("fields", (F.array_position("header", name) - 1).cast("int"))


def data_rows(parsed: DataFrame, dataset: str) -> DataFrame:
    """The parsed data rows of a dataset's accepted files."""
    return parsed.where((F.col("dataset") == dataset) & (F.col("row_no") > 0) & (F.col("status") == ACCEPTED))


def _typed(dataset: str, name: str, value):
    if name == "user_id":
        return integer_value(value, "bigint")
    if name in ("user_age", "popularity"):
        return integer_value(value, "int")
    if dataset == "users" and name == "created_at":
        return F.try_to_date(value, "yyyy-MM-dd")
    return value


def staged_rows(parsed: DataFrame, dataset: str, *more: str | Column) -> DataFrame:
    """Accepted data rows of a parsed frame as the dataset's typed staged columns, with ``more`` columns of the frame."""
    return data_rows(parsed, dataset).select(
        *[_typed(dataset, c, field(c)).alias(c) for c in STAGED_COLUMNS[dataset]], F.col("path").alias("source_path"), *more
    )


STAGED_TYPES = {"user_id": "bigint", "user_age": "int", "popularity": "int", "created_at": "date"}


def staged_schema(dataset: str) -> str:
    """DDL schema of a staged table."""
    cols = [f"{c} {STAGED_TYPES.get(c, 'string')}" for c in STAGED_COLUMNS[dataset]]
    return ", ".join([*cols, "source_path string"])


def stage_dataset(landing: DataFrame, dataset: str) -> DataFrame:
    """The merged staged table of one dataset: every row of every accepted file, aligned by name."""
    return staged_rows(parse_landing(landing.where(F.col("dataset") == dataset)), dataset)


def any_accepted(parsed: DataFrame, dataset: str) -> bool:
    """Whether a parsed frame holds an accepted file of the dataset, header-only ones included."""
    found = parsed.where((F.col("row_no") == 0) & (F.col("dataset") == dataset) & (F.col("status") == ACCEPTED))
    return not found.isEmpty()


def write_staged(
    spark: SparkSession, landing: DataFrame, dataset: str, staged_path: str, report_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Stage one dataset: parse once, report every file's verdict, overwrite the staged table.

    The parse is checkpointed so the verdicts and the rows come from one pass. When no
    file is accepted the old staged table is left in place. Returns ``(staged, verdicts)``
    of this run, both backed by the checkpointed parse.
    """
    parsed = parse_landing(landing.where(F.col("dataset") == dataset)).checkpoint(eager=True)
    verdicts = file_verdicts(parsed)
    if report_path is not None:
        verdicts.write.mode("overwrite").parquet(report_path)
    if any_accepted(parsed, dataset):
        staged_rows(parsed, dataset).write.mode("overwrite").parquet(staged_path)
    return staged_rows(parsed, dataset), verdicts


def merged_columns(parsed: DataFrame) -> DataFrame:
    """(dataset, column_name, position, n_files) of the table that holds every column of a dataset's accepted files.

    The required columns come first, even if no file has them, then the others as first seen, taking files by
    path and columns in header order.
    """
    files = parsed.where((F.col("row_no") == 0) & (F.col("status") == ACCEPTED))
    needed = F.create_map(*[x for d, cs in REQUIRED_COLUMNS.items() for x in (F.lit(d), F.array(*map(F.lit, cs)))])
    required = files.select("dataset").distinct().select("dataset", F.posexplode(needed[F.col("dataset")]).alias("pos", "column_name"))
    seen = files.select("dataset", "path", F.posexplode("header").alias("pos", "column_name"))
    places = seen.select("dataset", "column_name", F.lit(1).alias("n"), F.struct(F.lit(1).alias("late"), "path", "pos").alias("first"))
    places = places.union(
        required.select("dataset", "column_name", F.lit(0), F.struct(F.lit(0), F.lit(""), "pos"))
    )
    found = places.groupBy("dataset", "column_name").agg(F.sum("n").alias("n_files"), F.min("first").alias("first"))
    order = Window.partitionBy("dataset").orderBy("first")
    return found.select("dataset", "column_name", F.row_number().over(order).alias("position"), "n_files")


def merge_all_columns(landing: DataFrame, folder: str) -> DataFrame:
    """Write one table per dataset with every column that any accepted file carries, all as text; describe them.

    ``folder``/dataset holds the rows of all accepted files, matched by lower-cased column name, NULL where a file lacks
    the column. Returns a row per column: ``dataset``, ``column_name``, ``position`` (from 1), ``n_files`` that have it,
    ``n_rows`` of the table and ``n_values`` that are not NULL. A dataset without accepted files keeps its old table
    and gives no rows.

    Each file is read once. The headers fix the columns, whose names pass through the driver, and rows and values
    are counted in the written table.
    """
    spark = landing.sparkSession
    parsed = parse_landing(landing).checkpoint(eager=True)
    columns, described = {}, []
    for c in merged_columns(parsed).orderBy("dataset", "position").collect():
        columns.setdefault(c.dataset, []).append(c)
    for dataset, found in columns.items():
        path = posixpath.join(folder, dataset)
        rows = data_rows(parsed, dataset).select(*[field(c.column_name).alias(c.column_name) for c in found])
        rows.write.mode("overwrite").parquet(path)
        stored = spark.read.schema(rows.schema).parquet(path)
        counts = stored.agg(F.count(F.lit(1)), *(F.count(stored[k]) for k in range(len(found)))).first()
        described += [(*c[:4], counts[0], counts[k]) for k, c in enumerate(found, 1)]
    return spark.createDataFrame(
        described, "dataset string, column_name string, position int, n_files bigint, n_rows bigint, n_values bigint"
    )


REASONS = ("missing", "bad_time", "unknown_track", "repeated")


def checked_rows(parsed: DataFrame, dataset: str) -> DataFrame:
    """The staged rows of a dataset with the first ``reason`` for which a row can't be used, NULL if there is none.

    A required column is missing, a play's time is unreadable or no accepted songs file has its track, or an earlier
    row equals it in all staged columns. Files are taken by arrival and path.
    """
    columns = STAGED_COLUMNS[dataset]
    rows = staged_rows(parsed, dataset, "path", F.struct("landed_at", "path", "row_no").alias("place"))
    first = F.min("place").over(Window.partitionBy(*columns))
    missing = reduce(Column.__or__, [F.col(c).isNull() for c in REQUIRED_COLUMNS[dataset]])
    reason = F.when(missing, "missing")
    if dataset == "streams":
        tracks = staged_rows(parsed, "songs").where("track_id IS NOT NULL").select("track_id", F.lit(True).alias("known")).distinct()
        rows = rows.join(tracks, "track_id", "left")
        reason = reason.when(listen_date(F.col("listen_time")).isNull(), "bad_time").when(F.col("known").isNull(), "unknown_track")
    return rows.withColumn("first", first).select(
        *columns, "path", reason.when(F.col("place") != F.col("first"), "repeated").alias("reason")
    )


def validate_landing(landing: DataFrame, folder: str) -> DataFrame:
    """Write the usable rows of all accepted files and, apart from them, the others with their file and reason.

    ``folder``/valid and ``folder``/rejected hold a table for each dataset, ``folder``/landing_file_report the verdict on every
    file. Returns a row per accepted file: ``path``, ``dataset``, ``n_rows``, the rows set aside by reason, and ``n_valid``.
    A file that is delivered again adds no valid rows.
    """
    spark = landing.sparkSession
    parsed = parse_landing(landing).checkpoint(eager=True)
    verdicts = file_verdicts(parsed)
    verdicts.write.mode("overwrite").parquet(posixpath.join(folder, "landing_file_report"))
    counts = spark.createDataFrame([], "path string, reason string, n bigint")
    for dataset in DATASETS:
        checked = posixpath.join(folder, "checked", dataset)
        checked_rows(parsed, dataset).write.mode("overwrite").parquet(checked)
        rows = spark.read.parquet(checked)
        rows.where("reason IS NULL").drop("reason").write.mode("overwrite").parquet(posixpath.join(folder, "valid", dataset))
        rows.where("reason IS NOT NULL").write.mode("overwrite").parquet(posixpath.join(folder, "rejected", dataset))
        counts = counts.union(rows.groupBy("path", F.coalesce("reason", F.lit("valid")).alias("reason")).agg(F.count(F.lit(1)).alias("n")))
    by_reason = counts.groupBy("path").pivot("reason", [*REASONS, "valid"]).agg(F.sum("n"))
    files = verdicts.where(F.col("status") == ACCEPTED).join(by_reason, "path", "left")
    return files.select("path", "dataset", "n_rows", *(F.coalesce(r, F.lit(0)).alias(f"n_{r}") for r in (*REASONS, "valid")))
