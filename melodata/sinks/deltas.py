"""Tables that grow by one delta per batch, are added up on reading and can be compacted.

A batch writes its delta to a folder named by its number, so a repeated batch replaces its own delta and counts
once. Compaction adds up all deltas so far into one table and then lists it as finished; from then on readers take
that table and the later deltas. A compaction that stopped is not listed and changes nothing.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodata.sinks.commits import commit, committed
from melodata.sinks.staging import stored


def write_delta(rows: DataFrame, path: str, batch_id: int) -> None:
    """Make ``rows`` the delta of a batch."""
    rows.write.mode("overwrite").parquet(posixpath.join(path, "deltas", f"batch={batch_id}"))


def read_deltas(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All that was written, yet to be added up: the latest compacted table and the deltas after it."""
    last = committed(spark, posixpath.join(path, "compactions"), "upto bigint, run string").orderBy(F.desc("upto")).first()
    deltas = stored(spark, posixpath.join(path, "deltas"), f"{schema}, batch bigint")
    if last is None:
        return deltas.drop("batch")
    whole = spark.read.schema(schema).parquet(posixpath.join(path, "compacted", last["run"]))
    return whole.union(deltas.where(F.col("batch") > last["upto"]).drop("batch"))


def compact(spark: SparkSession, path: str, schema: str, add_up: Callable[[DataFrame], DataFrame]) -> None:
    """Add up everything written so far into one table. No batch may be running."""
    upto = stored(spark, posixpath.join(path, "deltas"), f"{schema}, batch bigint").agg(F.max("batch")).first()[0]
    if upto is not None:
        run = uuid.uuid4().hex
        add_up(read_deltas(spark, path, schema)).write.parquet(posixpath.join(path, "compacted", run))
        commit(spark.createDataFrame([(upto, run)], "upto bigint, run string"), posixpath.join(path, "compactions"))
