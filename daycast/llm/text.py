"""Words and shingles of whole texts as arrays of 64-bit hashes.

Letters A-Z count as lower case. Words are the longest runs of characters
other than the six ASCII white-space characters. A null text is empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

SHINGLE_WORDS = 5
#: Characters that are hashed at a time; each takes about 30 bytes of memory meanwhile.
HASHED_CHARS = 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
#: A random value per byte; 0 for white space, equal for both cases of a letter.
_BYTE = np.where(_SPACE, 0, np.random.default_rng(5).integers(1, 2**63, 256, np.uint64)[_LOWER]).astype(np.uint64)
#: An odd base and its inverse modulo 2**64: a word's hash must not depend on its place.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """The words of several texts, one after the other."""

    hashes: np.ndarray  # 64-bit hash of each word
    starts: np.ndarray  # its first byte in ``data``
    ends: np.ndarray  # the byte after its last
    first: np.ndarray  # text i has the words first[i] to first[i + 1]
    data: bytes  # the texts in UTF-8, a space after each
    offsets: np.ndarray  # text i starts at byte offsets[i]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[:1] = 1
    return np.cumprod(p, dtype=np.uint64)


def utf8(text: str | None) -> bytes:
    return text.encode("utf-8", "replace") if isinstance(text, str) else b""


def find_words(texts: Iterable[str | None]) -> Words:
    """Find and hash the words of all texts in one go over their bytes."""
    parts = [utf8(t) for t in texts]
    offsets = np.cumsum([0, *(len(p) + 1 for p in parts)])
    data = b" ".join([*parts, b""])
    codes = np.frombuffer(data, np.uint8)
    space = _SPACE[codes]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(codes) and not space[0]:
        edge = np.r_[0, edge]
    starts, ends = edge[::2], edge[1::2]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE[codes] * _powers(_BASE, len(codes)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(codes))[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbouring words, across texts."""
    total = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size if len(total) else 0):
        total = total * np.uint64(_BASE) + hashes[k : len(hashes) - size + 1 + k]
    return mix(total + np.uint64(size))


def shingle_sets(texts: Iterable[str | None], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, all its words; one without
    words has none. About ``HASHED_CHARS`` characters are hashed at a time.
    """
    sets, part, chars = [], [], 0
    for text in texts:
        part.append(text)
        chars += len(text) if isinstance(text, str) else 0
        if chars >= HASHED_CHARS:
            sets += _shingle_sets(part, size)
            part, chars = [], 0
    return sets + _shingle_sets(part, size)


def _shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    w = find_words(texts)
    whole = runs(w.hashes, size)
    sets = []
    for a, b in zip(w.first[:-1], w.first[1:], strict=True):
        s = np.sort(whole[a : b - size + 1]) if b - a >= size else runs(w.hashes[a:b], b - a) if b > a else whole[:0]
        sets.append(s[np.r_[True, s[1:] != s[:-1]]] if len(s) else s)
    return sets


def pieces(batches: Iterator[pd.DataFrame], column: str = "text", chars: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """Cut batches so that each holds about ``chars`` characters, and one row at least."""
    for batch in batches:
        if len(batch):
            part = (batch[column].str.len().fillna(0).cumsum() // chars).to_numpy()
            cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                yield batch.iloc[a:b]
