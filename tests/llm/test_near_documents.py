"""Near-duplicate documents against a pairwise comparison of all shingle sets."""

from __future__ import annotations

import random
import re
from itertools import combinations

from melodata.llm.near_documents import keep_one_of_each, near_documents

SCHEMA = "doc_id long, text string, bucket string, label int"


def _sets(texts: dict[int, str | None]) -> dict[int, set]:
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for i, t in texts.items()}
    return {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in words.items()}


def _expected(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    sets, label = _sets(texts), {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    return label


def _check(spark, texts, percent=85):
    rows = [(i, t, "clash", 1) for i, t in texts.items()]
    got = {r.doc_id: r for r in near_documents(spark.createDataFrame(rows, SCHEMA), percent).collect()}
    want = _expected(texts, percent)
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in _sets(texts).items()}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_copies_chains_and_odd_texts(spark):
    rng = random.Random(3)
    def word():
        return "".join(rng.choices("abcdefgh", k=6))

    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one two", 4: "One  TWO", 5: "one two three"}
    base = [word() for _ in range(200)]
    for i in range(10, 60):  # each text changes one more word of the one before: a chain of links
        base = list(base)
        base[rng.randrange(200)] = word()
        texts[i] = " ".join(base)
    for i in range(60, 100):
        texts[i] = " ".join(word() for _ in range(rng.randrange(1, 120)))
    texts[100], texts[101] = texts[60].upper(), "x" * 1_200_000 + " " + "long text " * 150_000
    texts[102] = texts[101]
    _check(spark, texts)


def test_empty_table(spark):
    assert near_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_and_missing_ids(spark):
    text, other = "a b c d e f g", "quite another text of several words"
    rows = [(5, text, "", 0), (5, text, "", 0), (5, other, "", 0), (None, text, "", 0), (7, None, "", 0), (7, "", None, None)]
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_documents(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, 0, True), (5, 0, False), (5, 0, False), (5, 0, False), (7, 7, True), (7, 7, True)]
    kept = keep_one_of_each(spark.createDataFrame(rows[:3] + rows[4:] + [(8, text, "", 0)], SCHEMA)).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(5, text), (5, other), (7, ""), (7, "")]


def test_columns_with_helper_names_stay(spark):
    rows = [(1, "a b c d e f", "x", 7), (2, "a b c d e f", "y", 8), (3, "other words", None, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, _id string, copy int"))
    assert kept.columns == ["doc_id", "text", "_id", "copy"]
    assert sorted(tuple(r) for r in kept.collect()) == [rows[0], rows[2]]
