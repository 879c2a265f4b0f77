"""Connected groups of near-duplicate items, from buckets of items that may be alike."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodata.llm.joins import hot_keys, join_spread, saved

# Members of one bucket that a task compares with the others of that bucket.
SLICE_MEMBERS = 1000


def components(links: DataFrame) -> DataFrame:
    """(id, label) of every linked id, where label is the smallest id that it reaches over ``links`` (a, b).

    Rounds of taking the smallest label among neighbours and then the label of one's label run
    until nothing changes. Ids without a link are absent. No links give no rows.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    edges = saved(both, "edges")
    hot = hot_keys(edges, "b")
    labels = saved(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    # Labels only ever fall, so equal sums mean that no label changed.
    total = F.sum(F.col("label").cast("decimal(38,0)"))
    before = labels.agg(total).first()[0]
    while True:
        heard = join_spread(edges, labels.withColumnRenamed("id", "b"), "b", "a", hot=hot)
        step = saved(
            heard.select(F.col("a").alias("id"), "label").union(labels).groupBy("id").agg(F.min("label").alias("label")),
            "labels",
        )
        onward = step.select(F.col("id").alias("label"), F.col("label").alias("further"))
        after = step.agg(total).first()[0]
        if after == before:
            return labels
        labels = saved(join_spread(step, onward, "label", "id").select("id", F.col("further").alias("label")), "labels")
        before = labels.agg(total).first()[0]


def connect(
    members: DataFrame,
    distance: Callable[[Column, Column], Column],
    most: int,
    confirm: Callable[[DataFrame], DataFrame],
    rounds: int = 1,
) -> DataFrame:
    """(id, label) of the groups that the confirmed links between members of one bucket form.

    ``members`` holds (bucket, id, sig), saved. ``distance`` estimates the difference of two
    signatures; pairs above ``most`` are not looked at. ``confirm`` takes pairs (a, b) and returns
    those that hold.

    Listing all pairs of a bucket would grow with its square. So in each of ``rounds`` each bucket names one of its members,
    and each other member that is not in the same group yet is linked to the nearest of the members that its buckets named.
    That joins nearly all that belongs together, the more the more rounds. A last pass compares what is left: members of a bucket that
    are still in different groups.
    """
    links, left, hot = None, members.withColumn("label", F.col("id")), hot_keys(members, "bucket")
    for turn in range(rounds):
        order = F.xxhash64("id", F.lit(turn)) if turn else F.col("id")
        named = F.min_by(F.struct("id", "sig", "label"), order).alias("named")
        centres = left.groupBy("bucket").agg(named, F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        gap = distance(F.col("sig"), F.col("named.sig"))
        star = join_spread(left, centres.select("bucket", "named"), "bucket", "id", hot=hot)
        star = star.where((F.col("label") != F.col("named.label")) & (gap <= most))
        nearest = star.groupBy(F.col("id").alias("b")).agg(F.min(F.struct(gap.alias("gap"), "named.id")).alias("to"))
        found = confirm(saved(nearest.select(F.col("to.id").alias("a"), "b"), "pairs")).select("a", "b")
        links = saved(found if links is None else links.union(found), "links")
        labels = components(links)
        # Joined twice rather than saved, as most members need not be looked at again.
        labelled = left.drop("label").join(labels, "id", "left").select("bucket", "id", "sig", F.coalesce("label", "id").alias("label"))
        open_buckets = (
            labelled.groupBy("bucket")
            .agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("n"))
            .where("low < high")
            .select("bucket", F.ceil(F.col("n") / SLICE_MEMBERS).cast("int").alias("slices"))
        )
        sliced = saved(join_spread(labelled, saved(open_buckets, "open-buckets"), "bucket", "id", hot=hot), "members")
        left = sliced.drop("slices")
        if left.isEmpty():
            return labels
    one = sliced.withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int")).alias("x")
    other = sliced.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).alias("y")
    pairs = one.join(
        other,
        (F.col("x.bucket") == F.col("y.bucket"))
        & (F.col("x.slice") == F.col("y.slice"))
        & (F.col("x.id") < F.col("y.id"))
        & (F.col("x.label") != F.col("y.label"))
        & (distance(F.col("x.sig"), F.col("y.sig")) <= most),
    ).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    last = confirm(saved(pairs.distinct(), "pairs"))
    return components(saved(links.union(last.select("a", "b")), "links"))
