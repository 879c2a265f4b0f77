"""Toxic passages: maximum-scoring segments over token log-odds, calibrated by extreme values."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from melodata.llm.joins import saved
from melodata.llm.shingles import mix, shingle_set

# Labelled documents to learn from; of more, those with the smallest hash of doc_id are taken.
MOST_LABELLED = 20_000
# One labelled document in CALIBRATE_EVERY sets the scale of scores; the others set the weights.
CALIBRATE_EVERY = 4
PREDICT_FROM = 0.7
# Surprise below this tells texts no further apart.
LOWEST = -10.0
# Documents that a word's parent stem counts for in its log-odds.
PRIOR = 10.0
# Least gain in log-likelihood with which a stem or word leans by itself, not by chance.
LEAST_GAIN = 8.0
# What a token without a toxic leaning takes off a running passage.
DRIFT = 0.1
_STEMS = (4, 5)
_WORD = re.compile(r"[^\W\d_]+")
_CACHE = 500_000


def nodes(word: str) -> list[str]:
    """The stems of a word from short to long, then the word itself (marked by a blank)."""
    return [*(word[:k] for k in _STEMS if len(word) > k), f"{word} "]


def log_odds(toxic: dict[str, float], clean: dict[str, float], share: float) -> dict[str, float]:
    """Log-odds of the toxic class for stems and words, against its ``share`` of documents.

    The prior of each node is a Dirichlet centred on its shorter stem's posterior, so a rare
    inflection leans as its stem does. Nodes without a toxic stem above them that don't clearly
    lean to the toxic class themselves are left out.
    """
    base, posterior, weights = math.log(share / (1 - share)), {}, {}
    for node in sorted(toxic.keys() | clean.keys(), key=lambda x: (x.endswith(" "), len(x), x)):
        above = next((x for x in (node.rstrip(" ")[:k] for k in reversed(_STEMS)) if x != node and x in posterior), None)
        centre = posterior.get(above, share)
        yes, no = toxic.get(node, 0.0), clean.get(node, 0.0)
        at = posterior[node] = (yes + PRIOR * centre) / (yes + no + PRIOR)
        weight = math.log(at / (1 - at)) - base
        seen = yes / (yes + no)
        gain = yes * math.log(max(seen, 1e-9) / share) + no * math.log(max(1 - seen, 1e-9) / (1 - share))
        if above in weights or (seen > share and gain >= LEAST_GAIN):
            weights[node] = weight
    return weights


def passages(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) of a sequence, in one pass from left to right.

    Each segment knows the nearest earlier one that starts at a lower sum, so none is passed over twice.
    """
    total = np.cumsum(weights)
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before it, sum at its end, that earlier one
    for at in np.flatnonzero(weights > 0).tolist():
        first, low, high, k = at, float(total[at] - weights[at]), float(total[at]), len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= high:
                break
            first, _, low, _, before = found[k]
            del found[k:]
            k = before
        found.append((first, at, low, high, k))
    return [(a, b, high - low) for a, b, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Token weights, the share of toxic documents, and the extreme-value scale of clean texts."""

    weights: dict[str, float]
    share: float
    rate: float = 1.0
    size: float = 1.0
    slope: float = 1.0
    start: float = 0.0

    def __post_init__(self) -> None:
        self.known: dict[str, float] = {}

    def _weight(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= _CACHE:
                self.known.clear()
            found = next((self.weights[x] for x in reversed(nodes(word)) if x in self.weights), 0.0) - DRIFT
            self.known[word] = found
        return found

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        words = _WORD.findall((text or "").lower())
        return len(words), passages(np.fromiter(map(self._weight, words), float, len(words)))

    def surprise(self, length: int, found: list[tuple[int, int, float]]) -> float:
        """How unlikely a clean text of this length is to hold such passages: minus the log of the expected number.

        Every significant passage adds to it; with none, the best one counts alone.
        """
        each = [self.rate * s - math.log(self.size * max(length, 1)) for _, _, s in found]
        return sum(x for x in each if x > 0) or max(each, default=-math.inf)

    def score(self, text: str | None) -> tuple[float, int]:
        """Probability that a text is toxic, and its number of significant passages."""
        length, found = self.passages(text)
        significant = sum(self.rate * s > math.log(self.size * max(length, 1)) for _, _, s in found)
        if not self.share:
            return 0.0, 0
        at = self.slope * max(self.surprise(length, found), LOWEST) + self.start
        return 1 / (1 + math.exp(-min(max(at, -500.0), 500.0))), significant

    def calibrate(self, toxic: np.ndarray, found: list[tuple[int, list[tuple[int, int, float]]]]) -> None:
        """Set the scale from documents that the weights were not learned from.

        The best passage of clean texts follows an extreme-value distribution whose mode grows with
        the log of the length. A logistic curve then turns surprise into a probability.
        """
        best = np.array([max((s for _, _, s in x), default=0.0) for _, x in found])
        logs = np.log([max(n, 1) for n, _ in found])
        clean = toxic == 0
        if clean.sum() >= 20:
            for _ in range(20):
                rest = (best - logs / self.rate)[clean]
                self.rate = float(np.clip(math.pi / math.sqrt(6) / max(rest.std(), 1e-6), 0.5, 1.5))
            self.size = math.exp(self.rate * float((best - logs / self.rate)[clean].mean()) - 0.5772)
        x = np.array([max(self.surprise(n, f), LOWEST) for n, f in found])
        slope, start, base = 1.0, 0.0, math.log(self.share / (1 - self.share))
        for _ in range(200):  # Newton steps, held near a slope of 1 and the prior odds where there is little to learn from
            p = 1 / (1 + np.exp(-np.clip(slope * x + start, -30, 30)))
            w, off = p * (1 - p), toxic - p
            down = np.array([off @ x - (slope - 1), off.sum() - (start - base)])
            bend = np.array([[w @ (x * x) + 1, w @ x], [w @ x, w.sum() + 1]])
            move = np.linalg.solve(bend, down)
            slope, start = slope + float(np.clip(move[0], -0.5, 0.5)), start + float(np.clip(move[1], -1, 1))
        self.slope, self.start = max(slope, 0.05), start


def _one_vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Name the smallest shingle of each text, which near copies nearly always share."""
    for batch in batches:
        smallest = [mix(x).min() if len(x) else 0 for x in (shingle_set(t, 5) for t in batch["text"])]
        yield batch.assign(copies=np.array(smallest, np.uint64).view(np.int64))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[int, Counter] = defaultdict(Counter)
    for batch in batches:
        for text, toxic, vote in zip(batch["text"], batch["toxic"], batch["vote"], strict=True):
            words = set(_WORD.findall((text or "").lower()))
            for node in {x for word in words for x in nodes(word)}:
                counts[toxic][node] += vote
    for toxic, found in counts.items():
        yield pd.DataFrame({"node": list(found), "yes": [v * toxic for v in found.values()], "no": [v * (1 - toxic) for v in found.values()]})


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from labelled documents: ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most ``MOST_LABELLED`` rows are used, so the model has a bounded size. Near copies share one
    vote. Labels other than 0 and 1 are ignored. Without a toxic and a clean document
    nothing is learned, and every text scores 0.
    """
    sample = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = sample.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    marked = saved(texts.mapInPandas(_one_vote, "doc_id long, text string, toxic int, copies long"), "labelled")
    groups = marked.groupBy("copies").agg((1 / F.count(F.lit(1))).alias("vote"))  # one row per labelled text at most
    voting = marked.join(F.broadcast(groups), "copies").withColumn("part", F.pmod(F.xxhash64("copies"), F.lit(CALIBRATE_EVERY)))
    learn, check = voting.where("part > 0"), voting.where("part = 0")
    sums = {r.toxic: r.votes for r in learn.groupBy("toxic").agg(F.sum("vote").alias("votes")).collect()}
    if len(sums) < 2:
        return ToxicityModel({}, 0.0)
    share = sums[1] / (sums[0] + sums[1])
    counted = learn.select("text", "toxic", "vote").mapInPandas(_count, "node string, yes double, no double")
    table = counted.groupBy("node").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    # Only families of words with a node that clearly leans can get weights, so the others stay on the cluster.
    seen = "yes / (yes + no)"
    gain = f"yes * ln(greatest({seen}, 1e-9) / {share}) + no * ln(greatest(1 - {seen}, 1e-9) / {1 - share})"
    clear = table.where(f"{seen} > {share} AND {gain} >= {LEAST_GAIN * 0.999}")
    leaning = clear.select(F.expr(f"substring(node, 1, {_STEMS[0]})").alias("stem")).distinct()
    near = table.withColumn("stem", F.expr(f"substring(node, 1, {_STEMS[0]})")).join(F.broadcast(leaning), "stem").toPandas()
    model = ToxicityModel(log_odds(dict(zip(near.node, near.yes)), dict(zip(near.node, near.no)), share), share)

    rows = check.select("toxic", "text").toLocalIterator()  # a bounded sample, one text at a time
    found = [(r.toxic, model.passages(r.text)) for r in rows]
    if found:
        model.calibrate(np.array([t for t, _ in found], float), [x for _, x in found])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from ``PREDICT_FROM`` on) and ``n_passages`` of each document.

    Only the text decides. NULL, empty and wordless texts get the score of a text without any toxic
    passage. Whole texts are read; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.score(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [s for s, _ in found], "n_passages": [n for _, n in found]})

    scored = docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double, n_passages int")
    return scored.withColumn("predicted", (F.col("score") >= PREDICT_FROM).cast("int"))


def held_out() -> Column:
    """Documents kept out of training: those whose id's checksum leaves remainder 1 by three."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents under ``root``, learned from the labels of documents not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "n_passages")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without those predicted toxic, learned from the labels under ``root``. Other rows stay as they are."""
    known = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_toxicity(known, spark.read.parquet(f"{root}/labels.parquet").where(~held_out()))
    shared = spark.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield batch.filter(pa.array([shared.value.score(t)[0] < PREDICT_FROM for t in texts], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
