"""Exact SentencePiece BPE encoding by longest matches with backtracking, and decoding.

Merging characters pair by pair is replaced by a search over whole pieces. Two neighbouring
pieces can stand in the result only if merging their joint characters anew gives the same two
pieces, and a sequence in which all neighbours pass is the one that merging gives.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

MODEL_NAME = "piece_bpe_32k.model"
BLANK = "▁"
_CACHE = 1_000_000
_LETTER = r"[^\W\d_]"


class PieceEncoder:
    """Encodes text as the library does with a BPE model that keeps the text as it is but for blanks."""

    def __init__(self, model: bytes):
        self.model = model

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @cached_property
    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def ids(self) -> dict[str, int]:
        sp = self.library
        usable = (i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)))
        return {sp.id_to_piece(i): i for i in usable}

    @cached_property
    def chunks(self) -> re.Pattern:
        """The finest way to cut texts that cuts no piece, so that chunks are encoded by themselves."""
        pairs = {x for piece in self.ids for x in re.findall(rf"(?=({_LETTER})[\W\d_]|[\W\d_]({_LETTER}))", piece.lstrip(BLANK))}
        odd = "".join(sorted(set(map("".join, pairs))))  # letters that pieces join with other characters
        letter = rf"[^\W\d_{re.escape(odd)}]"
        ways = (
            rf"{BLANK}*{letter}+|{BLANK}*(?:(?!{BLANK}|{letter}).)+|{BLANK}+",
            rf"{BLANK}*[^{BLANK}]+|{BLANK}+",
            ".+",
        )
        return next(x for x in (re.compile(w, re.DOTALL) for w in ways) if all(map(x.fullmatch, self.ids)))

    @cached_property
    def scores(self) -> dict[str, float]:
        return {p: self.library.get_score(i) for p, i in self.ids.items()}

    @cached_property
    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece in self.ids:
            found.add_word(piece, len(piece))
        found.make_automaton()
        return found

    @cached_property
    def fits(self) -> dict[tuple[str, str], bool]:
        return {}

    @cached_property
    def known(self) -> dict[str, bytes]:
        return {}

    def merge(self, text: str) -> list[str]:
        """Merge neighbours, the best score first and the leftmost of equals, until no merge is left."""
        parts = list(text)
        while True:
            joined = [(-self.scores[x], k) for k, x in enumerate(map(str.__add__, parts, parts[1:])) if x in self.scores]
            if not joined:
                return parts
            k = min(joined)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the joint characters of two pieces gives these two again; ``left`` may be empty."""
        found = self.fits.get((left, right))
        if found is None:
            if len(self.fits) >= _CACHE:
                self.fits.clear()
            found = self.fits[left, right] = self.merge(left + right) == [x for x in (left, right) if x]
        return found

    def split(self, text: str) -> list[str]:
        """The pieces that merging all of ``text`` would give; characters without a piece stand alone."""
        size, ids, fits, compatible = len(text), self.ids, self.fits, self.compatible
        longest = [1] * size
        for end, length in self.matcher.iter(text):
            longest[end - length + 1] = length  # later matches from one start are longer
        # A prefix has one valid split at most, so a position whose rest can't be split is given up for good.
        failed = bytearray(size + 1)
        parts, before = [], ""
        at, length = 0, longest[0] if size else 0
        while at < size:
            after = at + length
            piece = text[at:after]
            if (length == 1 or piece in ids) and not failed[after]:
                fit = fits.get((before, piece))
                if compatible(before, piece) if fit is None else fit:
                    parts.append(piece)
                    before, at = piece, after
                    length = longest[at] if at < size else 0
                    continue
            length -= 1
            while not length:  # nothing fits here: take back the piece before and try a shorter one
                failed[at] = 1
                length = len(parts.pop())
                at -= length
                length -= 1
                before = parts[-1] if parts else ""
        return parts

    def _bytes(self, chunk: str) -> bytes:
        found: list[int] = []
        for piece in self.split(chunk):
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found.extend(self.library.piece_to_id(f"<0x{b:02X}>") for b in piece.encode())
        if len(self.known) >= _CACHE:
            self.known.clear()
        self.known[chunk] = packed = struct.pack(f"<{len(found)}I", *found)
        return packed

    def encode(self, text: str | None) -> bytes:
        """All ids with begin and end, as little-endian unsigned 32-bit integers."""
        begin, end = (np.uint32(x).tobytes() for x in (self.library.bos_id(), self.library.eos_id()))
        if not text:
            return begin + end
        chunks = self.chunks.findall(BLANK + text.replace(" ", BLANK))
        known, own = self.known, self._bytes
        return b"".join([begin, *[known.get(x) or own(x) for x in chunks], end])

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


def load_encoder(folder: str | None = None, name: str = MODEL_NAME) -> PieceEncoder:
    """Read a model file on the driver; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return PieceEncoder(f.read())


def encode_documents(docs: DataFrame, encoder: PieceEncoder, with_ids: bool = True) -> DataFrame:
    """Encode each whole text and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and, if asked for, ``ids``.
    NULL and empty texts have the begin and end ids alone. Rows with the same id are encoded one
    by one, other columns are ignored, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.encode(t) for t in batch["text"]]
            out = pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": [len(x) // 4 for x in found],
                    "ids_sha256": [hashlib.sha256(x).hexdigest() for x in found],
                    "decoded_sha256": [hashlib.sha256(shared.value.decode(x).encode()).hexdigest() for x in found],
                }
            )
            yield out.assign(ids=[np.frombuffer(x, "<u4").astype("i4") for x in found]) if with_ids else out

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInPandas(run, schema + ", ids array<int>" * with_ids)


def encoding_report(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents under ``root``."""
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"), load_encoder(), with_ids=False)
