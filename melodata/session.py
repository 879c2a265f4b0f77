"""Session settings and the shared folder jobs write their tables to."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark deals rows to tasks by their stored size. A play is stored in about ten bytes, but takes several hundred where a task
# sorts and groups it, so tasks get a part of Spark's usual share. The last size lets a join split the plays of a hit track, which all
# have one key, long before they reach Spark's usual limit.
TASK_SHARES = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
}

# Whether Spark removes the shuffle files of a query as soon as it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bound_tasks(spark: SparkSession) -> None:
    """Keep the rows of one task few enough for its memory; sizes that the session sets itself stay."""
    for key, size in TASK_SHARES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside leave no shuffle files behind.

    Otherwise those stay until the garbage collector of the driver finds them, and a job of many steps fills the disks with
    files that no step reads again. It suits tables that are written once, as a second run of the same query shuffles anew.
    """
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is set as
    the checkpoint folder. On a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder (for example on HDFS or an object store)"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="melodata-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "melodata", job, uuid.uuid4().hex)
