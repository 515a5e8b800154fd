"""Pack documents into as few fixed-length token sequences as possible.

Documents are encoded, cut only where they are longer than a sequence, and
dealt to groups that one task can pack. Each group is packed by best-fit
decreasing, and lower bounds from dual feasible functions certify how many
sequences its pieces need at least. A group that meets its bound is done but
for its emptiest sequence; one with a gap gives back its emptier half. What
comes back is dealt anew, so that groups exchange documents, and packed again,
until a single group holds all that is left.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daycast.llm.text import pieces
from daycast.session import ensure_checkpoint_dir, new_job_dir

#: Pieces that one task packs at a time, about.
GROUP_PIECES = 20_000
#: Words whose ids a Python worker keeps; the first that it meets are the most frequent.
KEPT_WORDS = 400_000


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never cross white space.

    Such a tokenizer gives a text the ids of its words, one after the other,
    so each distinct word is encoded once. Texts that may hold a special token
    are encoded whole.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: bytes) -> bytes:
        """The ids of a lower-case word. Plain letters need no normalising or splitting, nor do marks after them."""
        letters = word.rstrip(b".,;:!?")
        if not (letters.isalpha() and letters.isascii()):
            return self._ids(word.decode())
        if letters != word:
            return (self.known.get(letters) or self._word(letters)) + self._ids(word[len(letters) :].decode())
        return np.array([t.id for t in self.tokenizer.model.tokenize(word.decode())], "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out = []
        for text in texts:
            if not text:
                out.append(b"")
            elif "<|" in text:
                out.append(self._ids(text))
            else:
                words = text.encode("utf-8", "replace").lower().split()
                known = self.known
                new = {w: self._word(w) for w in {*words} if w not in known}
                if new and len(known) < KEPT_WORDS:
                    known.update(new)
                    new = {}
                out.append(b"".join([known.get(w) or new.get(w, b"") for w in words] if new else map(known.__getitem__, words)))
        return out


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder per Python worker, kept between tasks."""
    key = zlib.crc32(tokenizer.encode())
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer)
    return _encoders[key]


def token_pieces(documents: DataFrame, tokenizer: str, length: int, separator: int = 0, with_ids: bool = False) -> DataFrame:
    """Encode documents, end each with ``separator`` and cut it into pieces of at most ``length`` ids.

    With ``with_ids``, ``ids`` holds them as little-endian unsigned 32-bit integers.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = _encoder(shared.value), np.array([separator], "<u4").tobytes()
        for rows in pieces(batches):
            out = []
            for doc_id, ids in zip(rows["doc_id"], encoder.encode(rows["text"].tolist()), strict=True):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    out.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part), part)[: len(names)])
            yield pd.DataFrame(out, columns=names)

    columns = {"doc_id": "long", "piece": "int", "start": "long", "length": "long", "ids_crc32": "long"} | ({"ids": "binary"} if with_ids else {})
    names = list(columns)
    return documents.select("doc_id", "text").mapInPandas(cut, ", ".join(f"{name} {kind}" for name, kind in columns.items()))


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can do with less.

    For each k, lengths over ``capacity - k`` count as a whole bin, lengths
    under k as nothing and the others as they are; the sum of such a dual
    feasible function never exceeds the bins of a packing. k = 0 gives the
    plain volume.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number, volume = np.r_[0, np.cumsum(count)], np.r_[0, np.cumsum(count * np.arange(capacity + 1))]
    k = np.arange(capacity // 2 + 1)
    large = number[-1] - number[capacity - k + 1]
    middle = volume[capacity - k + 1] - volume[k]
    return int((large + -(-middle // capacity)).max(initial=0))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin of each length, and the room left in each bin."""
    order = np.argsort(-lengths, kind="stable")
    bins = np.empty(len(lengths), np.int64)
    room: list[int] = []
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms: list[int] = []  # those for which there are open bins, sorted
    for i, n in zip(order.tolist(), lengths[order].tolist(), strict=True):
        at = bisect_left(rooms, n)
        if at < len(rooms):
            left = rooms[at]
            b = open_bins[left].pop()
            if not open_bins[left]:
                del rooms[at]
        else:
            b, left = len(room), capacity
            room.append(capacity)
        bins[i] = b
        room[b] = left = left - n
        if left:
            if not open_bins[left]:
                rooms.insert(bisect_left(rooms, left), left)
            open_bins[left].append(b)
    return bins, np.array(room, np.int64)


def _filler(names: list[str], capacity: int, turn: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one group of rows and marks those that go back to be dealt anew."""

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins, room = best_fit(lengths, capacity)
        gap = len(room) - least_bins(lengths, capacity)
        back = np.zeros(len(room), bool)
        if not last:
            emptiest = np.argsort(-room, kind="stable")
            back[emptiest[: len(room) // 2 if gap else 1]] = True
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.r_[True, bins[order][1:] != bins[order][:-1]]
        offset = np.empty(len(rows), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        sequence = (turn << 56) + (int(rows["_group"].iloc[0]) << 24) + bins
        return rows[names].assign(sequence_id=sequence, offset=offset, _back=back[bins])

    return fill


def pack(items: DataFrame, capacity: int, group_items: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    The places in a sequence are gapless from offset 0. Rows keep their other
    columns. An empty table stays empty.
    """
    ensure_checkpoint_dir(items.sparkSession)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
    names = items.columns
    left, packed, turn, groups = items.checkpoint(), None, 0, 0
    while groups != 1:
        # Groups get fewer from turn to turn, whatever comes back.
        groups = max(1, min(-(-left.count() // group_items), groups - 1 if groups else 2**30))
        dealt = left.withColumn("_group", F.pmod(F.xxhash64(F.lit(turn), *names), F.lit(groups)))
        filled = dealt.groupBy("_group").applyInPandas(_filler(names, capacity, turn, groups == 1), f"{fields}, sequence_id long, offset long, _back boolean").checkpoint()
        done = filled.where(~F.col("_back")).drop("_back")
        packed = done if packed is None else packed.unionByName(done)
        left, turn = filled.where("_back").select(*names), turn + 1
    return packed


def packed_documents(documents: DataFrame, tokenizer_dir: str | None = None, length: int = 2048, with_ids: bool = False) -> DataFrame:
    """Pack whole documents into sequences of at most ``length`` tokens, one row per piece.

    A null text is empty and still takes its separator. ``tokenizer_dir``
    defaults to the environment variable ``TOKENIZER_DIR`` and is only read
    where this function is called. With ``with_ids`` each piece carries its token
    ids; they are stored once and joined to their places at the end.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        parts = token_pieces(documents, file.read(), length, with_ids=with_ids)
    places = ["doc_id", "piece", "start", "length", "ids_crc32"]
    if not with_ids:
        return pack(parts, length).select(*places, "sequence_id", "offset")
    folder = new_job_dir(documents.sparkSession, "token-ids")
    # Rows may repeat an id, so each piece gets a number of its own.
    parts.withColumn("number", F.monotonically_increasing_id()).write.parquet(folder)
    stored = documents.sparkSession.read.parquet(folder)
    placed = pack(stored.select("number", "length"), length).drop("length")
    return stored.join(placed, "number").select(*places, "sequence_id", "offset", "ids")
