"""Mixing sources: repetition counts follow the target weights and a Poisson distribution."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from melodata.llm.mixture import mix_sources

SCHEMA = "doc_id long, source string, rate string"


def test_weights_are_met(spark):
    rows = [(i, "big" if i < 9000 else ("small" if i < 11_900 else None), "clash") for i in range(12_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    out = mix_sources(docs, weights).collect()
    sizes = Counter(r.source for r in out)
    for source, want in (("big", 3000), ("small", 6000), (None, 3000)):  # the last is 30 copies of each row on average
        assert abs(sizes[source] - want) < 5 * math.sqrt(want)
    assert len({(r.doc_id, r.copy) for r in out}) == len(out)
    times = Counter(Counter(r.doc_id for r in out if r.source == "small").values())
    mean = 6000 / 2900
    for k in range(1, 6):
        want = 2900 * math.exp(-mean) * mean**k / math.factorial(k)
        assert abs(times[k] - want) < 5 * math.sqrt(want)
    assert {tuple(r) for r in out} == {tuple(r) for r in mix_sources(docs, weights).collect()}


def test_sizes_are_flattened_by_default(spark):
    rows = [(i, "a" if i < 6400 else "b", None) for i in range(6500)]
    sizes = Counter(r.source for r in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect())
    assert sizes["a"] / sizes["b"] == pytest.approx(8, rel=0.2)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_columns_with_helper_names_repeated_rows_and_missing_ids(spark, tmp_path):
    rows = [(i, "s", "c", "p") for i in (*range(200), 5, None)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, copy string, _parts string"))
    mixed.write.parquet(str(tmp_path / "mixed"))
    got = [tuple(r) for r in mixed.collect()]
    assert got and set(got) <= set(rows) and got.count(rows[5]) % 2 == 0
    longest = spark.createDataFrame([(1, "s", "word " * 1_000_000)], "doc_id long, source string, text string")
    assert all(len(r.text) == 5_000_000 for r in mix_sources(longest).collect())
