"""Joins for corpus tables in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodata.session import run_folder, shuffles_dropped

# A key with more than one in HOT_SHARE of the rows is split, so at most HOT_SHARE keys are.
HOT_SHARE = 1000
# Bits of the membership bitmap, 64 to a row: 524,288 rows of two longs at most, about 8 MB.
LEAST_BITMAP_BITS, MOST_BITMAP_BITS = 1 << 22, 1 << 25


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared run folder and read it back, which cuts its lineage and frees its shuffle files."""
    path = run_folder(df.sparkSession, name)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """(key, slices) of the at most ``HOT_SHARE`` keys that hold over one in ``HOT_SHARE`` rows."""
    total = rows.count()
    counts = rows.groupBy(key).count().where(F.col("count") * HOT_SHARE > total)
    # A key has no more slices than rows, which matters in small tables.
    slices = F.least("count", F.ceil(F.col("count") * F.lit(HOT_SHARE) / F.lit(max(total, 1)))).cast("int")
    return saved(counts.where(F.col(key).isNotNull()).select(key, slices.alias("_slices")), "hot-keys")


def join_spread(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner", hot: DataFrame | None = None
) -> DataFrame:
    """Join ``rows`` with ``table`` on ``key``, dealing each hot key of ``rows`` over many tasks.

    ``spread_by`` names the column of ``rows`` whose hash picks the slice. Rows of ``table`` with
    a hot key are copied once per slice. ``rows`` is read up to three times, so save it first.
    """
    hot = hot_keys(rows, key) if hot is None else hot
    slices = F.coalesce("_slices", F.lit(1))
    left = rows.join(F.broadcast(hot), key, "left").withColumn(
        "_slice", F.pmod(F.xxhash64(spread_by), slices).cast("int")
    )
    right = table.join(F.broadcast(hot), key, "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), slices - 1))
    )
    return left.drop("_slices").join(right.drop("_slices"), [key, "_slice"], how).drop("_slice")


def maybe_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key may be among the saved ``keys``: all that are, and some of the others.

    The keys set bits of a bitmap, the only thing broadcast. It spares a following exact join from shuffling
    rows that can't match. The bitmap grows with the number of keys, so that about one other row in nine passes. Beyond
    its limit, reached at four million keys, more and more others pass; the join that follows is exact all the same.
    """
    bits = min(max(LEAST_BITMAP_BITS, 8 << max(keys.count() - 1, 0).bit_length()), MOST_BITMAP_BITS)
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(bits))
    bitmap = keys.groupBy(F.shiftright(slot, 6).alias("_word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(xxhash64({key}), 64) as int))")).alias("_bits")
    )
    bit = F.expr(f"shiftright(_bits, cast(pmod(xxhash64({key}), 64) as int)) & 1")
    return (
        rows.withColumn("_word", F.shiftright(slot, 6))
        .join(F.broadcast(bitmap), "_word")
        .where(bit == 1)
        .drop("_word", "_bits")
    )
