"""Removal of repeated strings against counting every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from melodata.llm import repeats
from melodata.llm.repeats import LENGTH, remove_repeats

SCHEMA = "doc_id long, text string, first string"


def _expected(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(x[k : k + LENGTH] for x in raw for k in range(len(x) - LENGTH + 1))
    out = []
    for x in raw:
        gone = bytearray(len(x))
        for k in range(len(x) - LENGTH + 1):
            if seen[x[k : k + LENGTH]] > 1:
                gone[k : k + LENGTH] = b"\1" * LENGTH
        spans = sum(a and not b for a, b in zip(gone, b"\0" + gone[:-1]))
        out.append((len(x), sum(gone), spans, bytes(b for b, g in zip(x, gone) if not g)))
    return out


def _texts(rng):
    def random_text(n):
        return "".join(rng.choices("ab cdé\x00", k=n))

    passages = [random_text(n) for n in (150, 199, 200, 201, 340, 900)]
    texts = [None, "", "short", "a" * 199, "ab" * 99, "x" * 650, random_text(3000), "y" * 200]
    for _ in range(120):
        parts = [random_text(rng.randrange(1, 250)) + rng.choice(passages)[rng.randrange(3) :] for _ in range(rng.randrange(4))]
        texts.append("".join(parts) + random_text(rng.randrange(120)))
    near = list(texts[20] + passages[5] + texts[21])
    for _ in range(20):
        near[rng.randrange(len(near))] = "Z"
        texts.append("".join(near))
    return texts + [texts[30], texts[30], texts[-1]]


@pytest.mark.parametrize("most", [1000, 3])  # with 3, most anchors are settled by counting windows
def test_same_bytes_as_counting_windows(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_VARIANTS", most)
    monkeypatch.setattr(repeats, "_SUFFIXES", 2000)
    texts = _texts(random.Random(most))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    wrong = [i for i, want in enumerate(_expected(texts)) if got[i] != want]
    assert not wrong and len(got) == len(texts)


def test_long_text_and_repeated_ids(spark):
    text = random.Random(3).randbytes(1_100_000).hex()
    other = "0" + text[5000:9000] + text[1_048_400:1_049_000]
    rows = [(1, text, ""), (1, other, ""), (None, "z" * 250, ""), (2, "q" * 200, ""), (2, "q" * 200, "")]
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, 250, 250, 1), (1, 4601, 4600, 1), (1, 2_200_000, 4600, 2), (2, 200, 200, 1), (2, 200, 200, 1)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
