"""Find passages of evaluation benchmarks in documents, small edits allowed.

Benchmark items are cut into overlapping windows. A text within ``k`` edits of
a window of length ``w`` shares at least ``w + 1 - q - k * q`` of its runs of
``q`` characters (the q-gram lemma), all on nearly the same diagonal, that is at
nearly the same distance between their places in the text and in the window. So
shared runs are counted in bands of diagonals that overlap by half, only the
regions that reach the bound are kept, and a banded alignment verifies them.
Short items are searched for as they are, without edits.

Texts are compared in lower case with every run of characters that are neither
letters nor digits as one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.llm.text import mix, pieces, utf8

Q = 10
#: Passages of this length are found wherever in an item they start, since each holds a whole window.
PASSAGE = 100
#: Length of a window, and how far apart they start. Shorter items are one window.
WINDOW, STEP = 75, 25
#: Edits allowed per character of a passage. All of them can be in one window.
EDIT_SHARE = 0.06
#: Items with fewer characters must occur exactly, as whole words; those of fewer than ``Q`` are common phrases and tell no leak.
LEAST = 40
#: Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000

_PLAIN = np.full(256, 32, np.uint8)
_PLAIN[48:58] = np.arange(48, 58)
_PLAIN[65:91] = np.arange(97, 123)
_PLAIN[97:123] = np.arange(97, 123)
_PLAIN[128:] = np.arange(128, 256)


def plain(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The comparable characters of a UTF-8 text and the byte where each stands."""
    codes = _PLAIN[np.frombuffer(data, np.uint8)]
    at = np.flatnonzero((codes != 32) | np.r_[True, codes[:-1] != 32][: len(codes)])
    return codes[at], at


def grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` characters from each place on."""
    n = len(codes) - Q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    codes = np.ascontiguousarray(codes)
    eight = np.ndarray(len(codes) - 7, "<u8", codes, strides=(1,))
    return mix(eight[:n] + mix(eight[Q - 8 : Q - 8 + n]))


def meet(index: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in ``keys`` and in the sorted ``index`` that hold the same value."""
    low, high = np.searchsorted(index, keys), np.searchsorted(index, keys, "right")
    times = high - low
    return np.repeat(np.arange(len(keys)), times), np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())


class Windows:
    """The windows of some benchmark items, indexed by their q-grams."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.item: list[int] = []
        codes, allowed, short = [], [], []
        for item, text in items:
            whole = plain(utf8((text or "").strip()))[0]
            if len(whole) >= LEAST:
                for a in sorted({*range(0, max(len(whole) - WINDOW, 0), STEP), max(len(whole) - WINDOW, 0)}):
                    self.item.append(item)
                    codes.append(whole[a : a + WINDOW])
                    allowed.append(int(min(len(whole), PASSAGE) * EDIT_SHARE))
            elif len(words := whole.tobytes().strip()) >= Q:
                short.append((int(grams(np.frombuffer(words, np.uint8))[0]), item, words))
        short.sort(key=lambda s: s[0])
        self.short_keys = np.array([s[0] for s in short], np.uint64)
        self.short = [s[1:] for s in short]
        self.length = np.array([len(c) for c in codes], np.int64)
        self.edits = np.array(allowed, np.int64)
        self.codes = np.zeros((len(codes), WINDOW), np.uint8)
        for row, c in zip(self.codes, codes, strict=True):
            row[: len(c)] = c
        keys = [grams(c) for c in codes]
        order = np.argsort(found := np.concatenate([*keys, np.empty(0, np.uint64)]), kind="stable")
        self.keys = found[order]
        self.owner = np.repeat(np.arange(len(codes)), [len(k) for k in keys])[order]
        self.place = np.concatenate([*(np.arange(len(k)) for k in keys), np.empty(0, np.int64)]).astype(np.int64)[order]
        self.seen = np.zeros(2**22, bool)
        self.seen[self.keys >> np.uint64(42)] = True

    def regions(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows, and the diagonals near which the codes may hold them."""
        keys = grams(codes)
        at = np.flatnonzero(self.seen[keys >> np.uint64(42)])
        place, entry = meet(self.keys, keys[at])
        window = self.owner[entry]
        diagonal = at[place] - self.place[entry] + WINDOW
        needed = self.length + 1 - Q - self.edits * Q
        width = 2 * int(self.edits.max(initial=0)) + 2
        bands = []
        for shift in (0, width // 2):
            band = (diagonal + shift) // width
            key, first, count = np.unique(window * (len(codes) + 4 * WINDOW) + band, return_index=True, return_counts=True)
            enough = count >= np.maximum(needed[window[first]], 1)
            w, b = np.divmod(key[enough], len(codes) + 4 * WINDOW)
            bands.append(np.stack([w, b * width - shift - WINDOW]))
        both = np.concatenate(bands, axis=1)
        return both[0], both[1]

    def aligned(self, codes: np.ndarray, window: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
        """The least edits between each window and a part of the codes in its band."""
        most = int(self.edits.max(initial=0))
        band = 4 * most + 4
        padded = np.concatenate([np.zeros(2 * WINDOW, np.uint8), codes, np.zeros(2 * WINDOW + band, np.uint8)])
        start = diagonal - most + 2 * WINDOW
        steps = np.arange(band)
        cost = np.zeros((len(window), band), np.int64)
        best = np.full(len(window), WINDOW)
        for i in range(int(self.length.max(initial=0))):
            differs = padded[start[:, None] + i + steps] != self.codes[window, i][:, None]
            after = cost + differs
            after[:, :-1] = np.minimum(after[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(after - steps, axis=1) + steps
            best = np.where(self.length[window] == i + 1, cost.min(axis=1), best)
        return best


    def exact(self, codes: np.ndarray) -> list[tuple[int, int, int]]:
        """The short items that the codes hold as whole words: item, first place and last."""
        if not self.short:
            return []
        text, found = codes.tobytes(), []
        for a, entry in zip(*(x.tolist() for x in meet(self.short_keys, grams(codes))), strict=True):
            item, words = self.short[entry]
            b = a + len(words)
            if text.startswith(words, a) and text[max(a - 1, 0) : a] in (b"", b" ") and text[b : b + 1] in (b"", b" "):
                found.append((item, a, b - 1))
        return found


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items of which documents hold a passage.

    One row per document and item: ``doc_id``, ``item_id``, the UTF-8 byte
    ``start`` of the first passage found and its ``edits``. Clean documents have
    no row. Null and empty texts leak nothing, and neither do items of fewer
    than ``Q`` characters. However large the benchmark is, it is searched
    for in blocks of bounded size.
    """
    spark = documents.sparkSession
    sized = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    chars = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    found = None
    for block in range(blocks):
        rows = sized.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        shared = spark.sparkContext.broadcast([(r.item_id, r.text) for r in rows])

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            windows = Windows(shared.value)
            for rows in pieces(batches):
                parts = [utf8(t) for t in rows["text"]]
                ends = np.cumsum([len(p) + 1 for p in parts])
                codes, at = plain(b"\0".join([*parts, b""]))
                window, diagonal = windows.regions(codes)
                edits = windows.aligned(codes, window, diagonal)
                good = edits <= windows.edits[window]
                # A passage starts near its diagonal; its middle is surely in its document.
                middle = np.clip(diagonal[good] + windows.length[window[good]] // 2, 0, len(codes) - 1)
                owner = np.searchsorted(ends, at[middle], "right")
                start = np.maximum(at[np.clip(diagonal[good], 0, None)] - np.r_[0, ends][owner], 0)
                items = pd.Series(windows.item, dtype="Int64").to_numpy()[window[good]]
                table = pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[owner], "row": owner, "item_id": items, "start": start, "edits": edits[good]})
                short = np.array(windows.exact(codes), np.int64).reshape(-1, 3)
                first, last = at[short[:, 1]], at[short[:, 2]]
                owner = np.searchsorted(ends, first, "right")
                more = pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[np.minimum(owner, len(rows) - 1)], "row": owner, "item_id": short[:, 0], "start": first - np.r_[0, ends][owner], "edits": 0})
                # Words at the end of one text and the start of the next are no passage.
                table = pd.concat([table, more[owner == np.searchsorted(ends, last, "right")]])
                yield table.sort_values(["row", "start", "edits"]).drop_duplicates(["row", "item_id"]).drop(columns="row")

        leaks = documents.select("doc_id", "text").mapInPandas(search, "doc_id long, item_id long, start long, edits long")
        found = leaks if found is None else found.unionByName(leaks)
    return found
