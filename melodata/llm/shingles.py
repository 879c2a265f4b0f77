"""Hashes of words and word shingles of many texts at once, on byte arrays."""

from __future__ import annotations

import numpy as np

_SEGMENT = 1 << 20
_MASK = (1 << 64) - 1
_RNG = np.random.default_rng(20240601)
_STEP = int(_RNG.integers(1 << 62, 1 << 63)) * 2 + 5 & _MASK
_BYTE = _RNG.integers(1, _MASK, 256, dtype=np.uint64, endpoint=True)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_PLACE = _RNG.integers(1, _MASK, 64, dtype=np.uint64, endpoint=True) | np.uint64(1)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> list[np.ndarray]:
    """The first n powers of the hash base, and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        steps = np.empty((2, max(n, _SEGMENT)), np.uint64)
        steps[:, 0] = 1
        steps[0, 1:], steps[1, 1:] = _STEP, pow(_STEP, -1, 1 << 64)
        _powers[:] = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word; words are runs of bytes other than blank, tab and line ends."""
    raw, out, at = np.frombuffer(text, np.uint8), [], 0
    while at < len(raw):
        end = min(at + _SEGMENT, len(raw))
        while end < len(raw) and _IS_WORD[raw[end]]:  # cut between words only
            stop = np.flatnonzero(~_IS_WORD[raw[end : end + _SEGMENT]])
            end = end + int(stop[0]) if len(stop) else min(end + _SEGMENT, len(raw))
        part = raw[at:end]
        inside = np.concatenate(([False], _IS_WORD[part], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        if len(edges):
            up, down = _power(len(part))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[part] * up[: len(part)], dtype=np.uint64)))
            out.append(mix((sums[edges[1::2]] - sums[edges[::2]]) * down[edges[::2]]))
        at = end
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one shingle, no word gives none."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(words):
        return words
    n = min(size, len(words))
    runs = np.zeros(len(words) - n + 1, np.uint64) + np.uint64(n)
    for k in range(n):
        runs += words[k : k + len(runs)] * _PLACE[k]
    return np.unique(mix(runs))
