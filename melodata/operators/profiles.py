"""Listener profiles: latest values per listener, version history and country spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from melodata.functions import normalize_country

PROFILE_VALUES = ("user_name", "user_age", "user_country", "created_at")
PROFILE_COLUMNS = ("user_id", *PROFILE_VALUES, "landed_at")


def _latest_order():
    """Latest landed row first, then greatest source file, then values ascending with NULL last."""
    return [
        F.desc("landed_at"),
        F.desc("source_file"),
        *[F.asc_nulls_last(c) for c in PROFILE_VALUES],
    ]


def latest_user_profiles(users: DataFrame) -> DataFrame:
    """One row per non-NULL user_id with the values of its latest landed row.

    Ties fall to the greatest source file, then to the smallest values in column
    order. The choice depends only on the rows, so any order or batching of the
    input gives the same result, and identical repeats change nothing.
    """
    return latest_profiles_with_source(users).select(*PROFILE_COLUMNS)


def latest_profiles_with_source(users: DataFrame) -> DataFrame:
    """As ``latest_user_profiles`` but keeping ``source_file``, the tie-break needed to merge later batches."""
    w = Window.partitionBy("user_id").orderBy(*_latest_order())
    return (
        users.where(F.col("user_id").isNotNull())
        .select(*PROFILE_COLUMNS, "source_file")
        .withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def merge_user_profiles(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a batch of profile rows into a stored profile table (with ``source_file``) by user_id."""
    return latest_profiles_with_source(
        existing.select(*PROFILE_COLUMNS, "source_file").unionByName(
            updates.select(*PROFILE_COLUMNS, "source_file")
        )
    )


def user_profile_history(users: DataFrame) -> DataFrame:
    """Every distinct version of each listener profile with its validity interval.

    Identical versions collapse to their earliest landing; each version is valid until the next version of the same
    listener lands. Of versions that land in the same instant, the one from the greatest source file comes last, then
    the one with the smallest values, as in ``latest_user_profiles``; the others are valid for no time.
    """
    earliest = F.max(F.struct(-F.unix_micros("landed_at"), "source_file"))
    versions = users.where(F.col("user_id").isNotNull()).groupBy("user_id", *PROFILE_VALUES).agg(
        F.min("landed_at").alias("valid_from"), earliest["source_file"].alias("source_file")
    )
    w = Window.partitionBy("user_id").orderBy(
        "valid_from", "source_file", *[F.desc_nulls_first(c) for c in PROFILE_VALUES]
    )
    return versions.withColumn("valid_to", F.lead("valid_from").over(w)).select(
        "user_id",
        *PROFILE_VALUES,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def user_country_normalization(users: DataFrame) -> DataFrame:
    """Each distinct raw country spelling (NULL included), its canonical form and row count."""
    return (
        users.groupBy(F.col("user_country").alias("raw_country"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("raw_country", normalize_country(F.col("raw_country")).alias("country"), "n_rows")
    )
