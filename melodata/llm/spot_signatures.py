"""Document fingerprints from spot signatures: the content words that follow common words.

Common words stand all over running text but rarely in menus, tables and boilerplate. Each one is an
anchor, and the next content words after it form a chain; the set of a document's chains is its
fingerprint. An edit changes only the chains near it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from melodata.llm.joins import saved

# Articles and auxiliary verbs of English, German, French and Spanish.
ANCHORS = (
    "the a an is was are were be has have had will can "
    "der die das ein eine ist war hat "
    "le la les un une est était a "
    "el los las una es era ha"
).split()
# Other common words, which chains pass over.
SKIPPED = (
    "of and in to for with that this on at by from or as it "
    "und zu im für mit auf von den dem "
    "de et que en pour du des au ou "
    "y para por del con se"
).split()
# Content words after an anchor.
CHAIN = 2


def signatures(text: Column) -> Column:
    """Sorted distinct hashes of the chains of a text, as integers.

    A text without a chain gives its words instead, and one without letters gives itself. An empty
    text has an empty set, a NULL text gives NULL.
    """
    anchors, skipped = "|".join(dict.fromkeys(ANCHORS)), "|".join(SKIPPED)
    between = rf"(?:[^\p{{L}}]++(?:{skipped})(?!\p{{L}}))*+[^\p{{L}}]++"
    words = F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), between, " ")
    chain = rf"(?<= )(?:{anchors})(?=((?:(?: (?:{anchors})(?= ))*+ \p{{L}}++){{{CHAIN}}}))"
    chains = F.transform(F.regexp_extract_all(words, F.lit(chain), F.lit(1)), lambda x: F.hash(F.regexp_replace(x, rf" (?:{anchors})(?= )", "")))
    single = F.transform(F.split(F.trim(words), " "), lambda x: F.hash(x))
    # A one-element array computes the chains once for both uses.
    chosen = F.transform(
        F.array(chains),
        lambda x: F.when(F.size(x) > 0, x).when(F.trim(words) != "", single).when(text != "", F.array(F.hash(text))).otherwise(x),
    )[0]
    return F.when(text.isNotNull(), F.array_sort(F.array_distinct(chosen)))


def fingerprint(found: Column) -> Column:
    """A signature set as text: eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(found, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard index of two signature sets; two empty sets are alike."""
    both = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(both / (F.size(a) + F.size(b) - both))


def following(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with the columns ``next`` (a struct of ``order``) of the row that follows; the last is followed by the first.

    Rows are sorted into ranges, and only the first row of each range is looked at outside of it.
    """
    ranged = saved(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    own = F.struct(*order)
    starts = ranged.groupBy("range").agg(F.min(own).alias("start"))
    everything = Window.orderBy("range")  # one row for each range
    after = F.coalesce(F.lead("start").over(everything), F.first("start").over(everything))
    within = Window.partitionBy("range").orderBy(*order)
    return (
        ranged.join(F.broadcast(starts.select("range", after.alias("after"))), "range")
        .withColumn("next", F.coalesce(F.lead(own).over(within), "after"))
        .drop("range", "after")
    )


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of their edited forms, and how alike these are.

    A text is edited by putting the start of the next document, in order of ``doc_id``, in place of its
    last quarter. Returns ``doc_id``, ``n_chars``, ``edited`` (the text), ``found``, ``edited_found`` and
    ``next_found`` (signature sets). NULL texts count as empty. Rows that repeat both id and text count as one
    document and are returned as often as given; those that repeat the id alone are ordered by a hash of the text.
    An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text, F.lit(1)).alias("key"))
    sizes = rows.groupBy("doc_id", "key").agg(F.max(F.char_length("text")).alias("n_chars"))
    order = saved(following(sizes, "doc_id", "key"), "order")
    taken = F.floor(F.col("n_chars") / 4).cast("int").alias("taken")
    wanted = order.select("next.*", F.struct("doc_id", "key").alias("before"), taken)

    def same(a: DataFrame, b: DataFrame) -> Column:
        return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["key"] == b["key"])

    # Both joins deal out the texts in the same way, so they are shuffled once.
    texts = rows.withColumn("found", signatures(F.col("text")))
    heads = texts.join(wanted, same(texts, wanted)).select(
        "before.*", "taken", F.substring(F.col("text"), F.lit(1), F.col("taken")).alias("head"), F.col("found").alias("next_found")
    )
    heads = heads.dropDuplicates(["doc_id", "key"])  # repeated rows give the same start
    kept = F.substring(F.col("text"), F.lit(1), F.char_length("text") - F.col("taken"))
    joined = texts.join(heads, same(texts, heads)).select(
        texts["doc_id"], F.char_length("text").cast("long").alias("n_chars"), F.concat(kept, "head").alias("edited"), "found", "next_found"
    )
    return joined.withColumn("edited_found", signatures(F.col("edited")))


def fingerprint_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents under ``root``, and their likeness to an edited copy and to the next document."""
    return compare_edited(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("found")).alias("fingerprint"),
        fingerprint(F.col("edited_found")).alias("edited_fingerprint"),
        likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        likeness(F.col("found"), F.col("next_found")).alias("near_next"),
    )
