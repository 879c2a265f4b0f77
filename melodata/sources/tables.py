"""Readers for the staged tables: users, songs, listens and the landing objects.

Each table is a Parquet dataset named ``<name>.parquet`` under a root folder. The
readers only build scans; column pruning and filter pushdown happen when a query
selects from them.
"""

from __future__ import annotations

import math
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodata.session import bound_tasks

USERS = "users"
SONGS = "songs"
LISTENS = "listens"
LANDING_FILES = "landing_files"

# Rows that a task reads. Grouping them can take several hundred bytes for each.
TASK_ROWS = 500_000


def table_path(root: str, name: str) -> str:
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan out so that every task slot has work and no task gets many more than ``TASK_ROWS``.

    Spark splits a file by its size, but a Parquet row group is read by one task, however many rows it
    holds, and the other splits stay empty. So the rows of each split are counted, which reads only the files'
    footers. A scan that is dealt out well already is left as it is, with no extra shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    counts = df.groupBy(F.spark_partition_id().alias("split")).count()
    splits, rows, most = counts.agg(F.count("split"), F.sum("count"), F.max("count")).first()
    if splits and (splits < slots or most > 2 * TASK_ROWS):
        # Dealing rows out by number spares the sort that Spark puts before a repartition without a key.
        return df.repartition(max(slots, math.ceil(rows / TASK_ROWS)), F.monotonically_increasing_id())
    return df


def read_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, USERS)


def read_songs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SONGS)


def read_listens(spark: SparkSession, root: str, spread_rows: bool = True) -> DataFrame:
    """The listens table; with ``spread_rows``, spread over all task slots (see ``spread``).

    The session's tasks get smaller shares of rows from then on (see ``bound_tasks``).
    """
    bound_tasks(spark)
    df = read_table(spark, root, LISTENS)
    return spread(df) if spread_rows else df


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDING_FILES)
