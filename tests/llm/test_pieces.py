"""Piece encoding against the tokenizer library, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from melodata.llm.pieces import encode_documents, load_encoder


def test_same_ids_and_text_as_the_library(spark):
    encoder, rng = load_encoder(), random.Random(5)
    letters = " \n\tabcdetThersin▁é日本€².,-<>s0123\x00🙂  "
    texts = [None, "", " ", "<s> </s> <0x0A>", "a" * 3000, " " * 500, "the cat " * 40_000]
    texts += ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(1500)]
    rows = [(i % 1000, t, 7) for i, t in enumerate(texts)]  # ids repeat
    got = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids int"), encoder).collect()
    assert len(got) == len(texts)
    found = sorted((r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256, tuple(r.ids)) for r in got)
    want = []
    for i, text, _ in rows:
        ids = encoder.library.encode(text or "", add_bos=True, add_eos=True)
        decoded = hashlib.sha256(encoder.library.decode(ids).encode()).hexdigest()
        want.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), decoded, tuple(ids)))
    assert found == sorted(want)


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), load_encoder()).count() == 0
