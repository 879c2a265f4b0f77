"""Secret scanning with a ledger of contents, so that no content is scanned twice by the same rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from melodata.llm.joins import join_spread, saved
from melodata.session import run_folder


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what it looks like, and the least length of one group of the match."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
RULES_VERSION = "1"
LEDGER = "blob binary, spans array<struct<start:int,kind:int,end:int>>, rules string"


def rule_matches(text: Column, rule: Rule, number: int) -> Column:
    """Each match in its order: the code points since the last one, its length, and that of the group with a least length."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )

    def measured(part: Column, k: Column) -> Column:
        sizes = [F.char_length(part[i]).alias(i) for i in ("gap", "match", "value")]
        return F.struct(F.lit(number).alias("kind"), k.alias("k"), *sizes, F.lit(rule.least).alias("least"))

    # What follows the last match has no match of its own and is left out later.
    return F.when(text.rlike(rule.pattern), F.transform(parts, measured))


def text_spans(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(blob, spans) of the texts (blob, text) with secrets: (start, kind, end) in code points, leftmost first for each kind.

    Matches are placed by running sums over their lengths, so the time grows in proportion to the matches of a text. Texts
    may be repeated.
    """
    found = [F.coalesce(rule_matches(F.col("text"), rule, k), F.array()) for k, rule in enumerate(rules)]
    matches = texts.withColumn("row", F.monotonically_increasing_id()).select("blob", "row", F.inline(F.concat(*found))).where("match IS NOT NULL")
    so_far = Window.partitionBy("blob", "row", "kind").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    placed = matches.withColumn("end", F.sum(F.col("gap") + F.col("match")).over(so_far).cast("int")).where("value >= least")
    span = F.struct((F.col("end") - F.col("match")).alias("start"), "kind", "end")
    return placed.groupBy("blob").agg(F.sort_array(F.collect_set(span)).alias("spans"))


def scan_new(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, rules_version: str = RULES_VERSION) -> DataFrame:
    """Scan the contents of ``versions`` (path, blob, text) that the ledger lacks for these rules.

    Appends one row per content to the Parquet table ``ledger``, also for contents without findings,
    and returns the ledger's rows for these rules. A failed run appends nothing and can be repeated.
    """
    spark = versions.sparkSession
    try:
        done = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == rules_version).select("blob")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        done = spark.createDataFrame([], "blob binary")
    unseen = versions.groupBy("blob").agg(F.min("path").alias("path")).join(done, "blob", "left_anti")
    chosen = saved(unseen, "unseen")
    # A content without any path is addressed by NULL.
    texts = versions.join(chosen, versions["path"].eqNullSafe(chosen["path"]) & (versions["blob"] == chosen["blob"])).select(versions["blob"], "text")
    scanned = chosen.select("blob").join(text_spans(texts, rules), "blob", "left")
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    scanned.select("blob", F.coalesce("spans", none).alias("spans"), F.lit(rules_version).alias("rules")).write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == rules_version)


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, rules_version: str = RULES_VERSION) -> DataFrame:
    """``doc_id`` and ``spans`` (start, kind, end; kind is the rule's number) of the secrets of each document.

    Contents are addressed by SHA-256, so copies are scanned once and their findings go to all
    documents that hold them. A NULL text counts as empty. Repeated rows are returned as often as given.
    """
    text = F.coalesce("text", F.lit(""))
    versions = docs.select(F.col("doc_id").alias("path"), F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    found = scan_new(versions, ledger, rules, rules_version).groupBy("blob").agg(F.first("spans").alias("spans"))
    paths = saved(versions.select("path", "blob"), "paths")
    return join_spread(paths, found, "blob", "path").select(F.col("path").alias("doc_id"), "spans")


def secrets_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents under ``root``, with a new ledger: counts by kind and where they stand."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"), run_folder(spark, "secrets-ledger"))
    kinds = F.array(*(F.lit(r.kind) for r in RULES))
    text = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")
    found_kinds = F.col("spans.kind")
    counts = [(F.size("spans") - F.size(F.array_remove(found_kinds, k))).cast("long").alias(f"n_{r.kind}") for k, r in enumerate(RULES)]
    return found.select("doc_id", *counts, F.sha2(text, 256).alias("base_sha256"), text.alias("spans"))
