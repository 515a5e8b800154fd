"""Score texts with a Katz back-off model of word pairs.

A pair seen in training has its Good-Turing discounted relative frequency. Any
other pair backs off: the word's own probability times a weight of the word
before it, chosen so that the probabilities of all words after it sum to 1
exactly. A word's own probability is its count plus one over the sum of these,
with one place for all unknown words. Every text is a run of words and an end,
and the end of one text comes before the first word of the next.

Every pair of neighbouring words is counted. The counts are a table as large as
the corpus makes it. Its parts are kept and moved as compressed columns of many
pairs, and hold about as many pairs each, however large the corpus. A rare word's
pairs lie together, so that its own count and weight follow from them. Words and
pairs above a share of the corpus are few, whatever its size, and are sent to
every task; the pairs of such words are spread over all parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycast.llm.text import find_words, mix, pieces
from daycast.session import ensure_checkpoint_dir, new_job_dir

#: Words and pairs that make up this share of the corpus are looked up in the task: a million each at most.
COMMON_SHARE = 1e-6
#: Tokens of the corpus for each part of the table of pairs.
PART_TOKENS = 4_000_000
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Stands for the end of a text.
END = np.uint64(0x5BD1E9955BD1E995)
#: Rare words go by their hash with this bit set, frequent ones by their number.
RARE = np.uint64(1 << 63)
#: Stands for a missing document id.
NO_ID = -(1 << 63)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that the model doesn't learn from: a seventh, by a checksum of their id."""
    return F.crc32(F.col(doc_id).cast("string")) % 7 == 2


def tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Each token of the texts, and the text's place. The last is an end and counts as the one before the first."""
    w = find_words(texts)
    token = np.insert(w.hashes, w.first[1:], END)
    return token, np.repeat(np.arange(len(texts)), np.diff(w.first) + 1)


class Common(NamedTuple):
    """The frequent words, sorted by hash. The more often one occurs, the smaller is its number."""

    words: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray  # by number

    def find(self, token: np.ndarray) -> np.ndarray:
        """The number of each token, or -1."""
        at = np.minimum(np.searchsorted(self.words, token), len(self.words) - 1)
        return np.where(self.words[at] == token, self.numbers[at], -1)

    def name(self, token: np.ndarray) -> np.ndarray:
        """The number of frequent tokens, and the marked hash of others."""
        at = self.find(token)
        return np.where(at >= 0, at.astype(np.uint64), token | RARE)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair; pairs of frequent words are in order."""
    return (first << np.uint64(21) | first >> np.uint64(43)) ^ second


def parts_of(word: np.ndarray, other: np.ndarray, parts: int) -> np.ndarray:
    """The part for each pair: that of ``word`` if it is rare, else that of ``other`` if that is, else any."""
    key = np.where(word >= RARE, word, np.where(other >= RARE, other, pair_keys(word, other)))
    return (mix(key) % np.uint64(parts)).astype(np.int64)


def pack(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit values, compressed with bytes of the same rank side by side."""
    return zlib.compress(b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns), 1)


def unpack(blocks: Iterable[bytes], width: int) -> np.ndarray:
    """The ``width`` columns of all blocks, one below the other."""
    found = [np.empty((width, 0), np.uint64)]
    for block in blocks:
        planes = np.frombuffer(zlib.decompress(block), np.uint8).reshape(width, 8, -1)
        found.append(np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64)[:, :, 0])
    return np.concatenate(found, axis=1)


def pair_order(part: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Sorts pairs by part, and there so that those of a word lie together, which compresses best."""
    near = np.where(first >= RARE, first << np.uint64(1) >> np.uint64(24), np.where(second >= RARE, second << np.uint64(1) >> np.uint64(24), first << np.uint64(20) | second))
    return np.argsort(part.astype(np.uint64) << np.uint64(40) | near, kind="stable")


def tally_runs(*columns: np.ndarray) -> list[np.ndarray]:
    """Neighbouring rows that are equal as one, with their number as a last column."""
    start = np.flatnonzero(np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)][: len(columns[0])])
    return [*(c[start] for c in columns), np.diff(np.r_[start, len(columns[0])]).astype(np.uint64)]


def deal(part: np.ndarray, *columns: np.ndarray) -> pd.DataFrame:
    """One row for each part: its ``data``."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else np.zeros(1, int)
    data = [pack(*(c[order[a:b]] for c in columns)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pd.DataFrame({"part": part[cuts[:-1]], "data": data})


def count_words(documents: DataFrame) -> DataFrame:
    """How often each token occurs: ``word``, its hash, and ``n``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in pieces(batches, chars=4_000_000):
            words, n = np.unique(tokens(rows["text"])[0], return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "n": n})

    return documents.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_pairs(documents: DataFrame, common, parts: int) -> DataFrame:
    """How often one token follows another: blocks for ``unpack_pairs``, by ``part``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in pieces(batches, chars=4_000_000):
            second = common.value.name(tokens(rows["text"])[0])
            first = np.roll(second, 1)
            part = parts_of(second, first, parts)
            order = pair_order(part, first, second)
            yield deal(*tally_runs(part[order], first[order], second[order]))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        first, second, n = unpack(rows["data"], 3)
        _, at, same = np.unique(pair_keys(first, second), return_index=True, return_inverse=True)
        first, second, n = first[at], second[at], np.bincount(same, n)
        # Every token has one before it, so the pairs that a rare word ends, which are all here, are as many as the word.
        rare, seen = second >= RARE, np.zeros(len(n))
        _, same = np.unique(second[rare], return_inverse=True)
        seen[rare] = np.bincount(same, n[rare])[same]
        part = parts_of(first, second, parts)
        order = pair_order(part, first, second)
        return deal(*(c[order] for c in (part, first, second, n.astype(np.uint64), seen.astype(np.uint64))))

    blocks = "part long, data binary"
    return documents.select("text").mapInPandas(count, blocks).groupBy("part").applyInPandas(merge, blocks)


def unpack_pairs(blocks: Iterable[bytes], common: Common) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of a table's blocks: ``first``, ``second``, how often they occur, and how often ``second`` does."""
    first, second, n, seen = unpack(blocks, 4)
    frequent = second < RARE  # their counts aren't stored
    seen[frequent] = common.counts[second[frequent].astype(np.int64)]
    return first, second, n, seen


def discounts(numbers: dict[int, int]) -> np.ndarray:
    """The share of its count that a pair keeps, by count up to ``DISCOUNTED``; ``numbers``: pairs by count.

    Where the numbers are too few or too uneven for Good-Turing's estimate,
    half an occurrence is taken off instead.
    """
    n = [numbers.get(r, 0) for r in range(DISCOUNTED + 2)]
    keep = np.ones(DISCOUNTED + 1)
    rest = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        share = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest < 1 else 0.0
        keep[r] = share if 0 < share < 1 else (r - 0.5) / r
    return keep


def masses(n: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """The discounted counts of pairs."""
    return n * np.where(n > DISCOUNTED, 1.0, keep[np.minimum(n, DISCOUNTED).astype(np.int64)])


def backoff_weights(times: np.ndarray, mass: np.ndarray, after: np.ndarray, size: int) -> np.ndarray:
    """Log10 of what words leave for unseen ones after them, over the share of these in the corpus.

    ``times``: their counts; ``mass``: discounted; ``after``: one more than the
    count of each word seen after them, summed. One more than the count in the
    denominator leaves something after any word.
    """
    return np.log10((1 - mass / (times + 1)) / ((size - after) / size))


class Model(NamedTuple):
    """What every task needs to know, and the table for the rest."""

    common: Common
    total: int  # tokens
    distinct: int
    keep: np.ndarray  # the share of its count that a pair keeps
    backoff: np.ndarray  # log10 of the weight, by number
    pairs: np.ndarray  # codes of the frequent pairs, sorted: both numbers in 32 bits each
    gains: np.ndarray  # log10 of their probability over that of the second word alone
    parts: int
    table: DataFrame  # all pairs, as ``count_pairs`` returns them

    @property
    def size(self) -> int:
        """The sum of one more than the count of each word, with one place for all unknown ones."""
        return self.total + self.distinct + 1


def train(documents: DataFrame) -> Model:
    """Count words and pairs of all documents and weigh them."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_job_dir(spark, "words")
    count_words(documents).write.parquet(folder)
    words = spark.read.parquet(folder)
    total, distinct = (x or 0 for x in words.agg(F.sum("n"), F.count("*")).first())
    size, least, parts = total + distinct + 1, COMMON_SHARE * total, 1 + total // PART_TOKENS
    common = words.where((F.col("n") >= least) | (F.col("word") == int(END.view(np.int64)))).toPandas()
    common = common.assign(word=common["word"].to_numpy(np.int64).view(np.uint64)).sort_values("word")
    if not len(common):
        common = pd.DataFrame({"word": np.array([END]), "n": [0]})
    counts = common["n"].to_numpy(np.int64)
    order = np.argsort(-counts, kind="stable")
    known = Common(common["word"].to_numpy(np.uint64), np.argsort(order), counts[order])
    shared = spark.sparkContext.broadcast(known)
    table = count_pairs(documents, shared, parts).checkpoint()

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in (b for rows in batches for b in rows["data"]):
            n, pairs = np.unique(unpack([block], 4)[2], return_counts=True)
            yield pd.DataFrame({"n": n.astype(np.int64), "pairs": pairs})[n <= DISCOUNTED + 1]

    numbers = table.mapInPandas(tally, "n long, pairs long").groupBy("n").agg(F.sum("pairs").alias("pairs"))
    keep = discounts({r.n: r.pairs for r in numbers.collect()})

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sums of all pairs that a frequent word begins, without a ``second``, and the frequent pairs."""
        for block in (b for rows in batches for b in rows["data"]):
            first, second, n, seen = unpack_pairs([block], shared.value)
            own = first < RARE
            first, second, n, seen = first[own].astype(np.int64), second[own].view(np.int64), n[own], seen[own]
            mass, often = masses(n, keep), n >= least
            firsts, same = np.unique(first, return_inverse=True)
            yield pd.DataFrame({"first": firsts, "second": -1, "mass": np.bincount(same, mass), "after": np.bincount(same, seen + np.uint64(1))})
            yield pd.DataFrame({"first": first[often], "second": second[often], "mass": mass[often], "after": 0.0})

    sums = table.mapInPandas(weigh, "first long, second long, mass double, after double").groupBy("first", "second").agg(F.sum("mass").alias("mass"), F.sum("after").alias("after")).toPandas()
    whole, frequent = sums[sums["second"] < 0], sums[sums["second"] >= 0]
    backoff = np.zeros(len(known.words))
    backoff[whole["first"]] = backoff_weights(known.counts[whole["first"]], whole["mass"].to_numpy(), whole["after"].to_numpy(), size)
    first, second = (frequent[c].to_numpy(np.int64) for c in ("first", "second"))
    gains = np.log10(frequent["mass"].to_numpy(float) / (known.counts[first] + 1) / (known.counts[second] + 1) * size)
    order = np.argsort(codes := first << 32 | second)
    return Model(known, total, distinct, keep, backoff, codes[order], gains[order], parts, table)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Log10 probabilities of whole texts, one row per document.

    ``n_tokens`` with the end; ``n_known``, those seen in training;
    ``base_score`` by the words alone and ``score`` by the model. A null text is
    empty and has an end only. Rows that repeat an id share the mean of theirs.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model._replace(table=None))

    def find(token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The names of the tokens, the place of each one's pair with that before it, and whether the pair is frequent."""
        m = shared.value
        second = m.common.name(token)
        first = np.roll(second, 1)
        codes = np.where((first < RARE) & (second < RARE), first << np.uint64(32) | second, RARE).view(np.int64)
        place = np.minimum(np.searchsorted(m.pairs, codes), max(len(m.pairs) - 1, 0))
        return second, place, m.pairs[place] == codes if len(m.pairs) else np.zeros(len(codes), bool)

    def common_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shared.value
        own, backoff, gains = np.r_[np.log10(m.common.counts + 1), 0.0], np.r_[m.backoff, 0.0], np.r_[m.gains, 0.0]
        for rows in pieces(batches):
            token, text = tokens(rows["text"])
            name, place, seen = find(token)
            at = np.where(name < RARE, name.view(np.int64), -1)
            known, n = np.r_[m.common.counts, 0][at] > 0, len(rows)
            gain = np.where(seen, gains[place], backoff[np.roll(at, 1)])
            yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "base": np.bincount(text, own[at], n), "gain": np.bincount(text, gain, n), "known": np.bincount(text, known, n).astype(np.int64), "tokens": np.bincount(text, minlength=n), "texts": 1})

    def open_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The pairs that the task can't weigh, by part: each once per document, with its number there."""
        m = shared.value
        for rows in pieces(batches, chars=4_000_000):
            token, text = tokens(rows["text"])
            second, _, seen = find(token)
            first, second, ids = np.roll(second, 1)[~seen], second[~seen], rows["doc_id"].to_numpy(np.int64).view(np.uint64)[text[~seen]]
            part = parts_of(first, second, m.parts)
            order = pair_order(part, first, second)
            yield deal(*tally_runs(*(c[order] for c in (part, first, second, ids))))

    def look_up(asked: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        m = shared.value
        first, second, n, seen = unpack_pairs(table["data"], m.common)
        mass, (words, same) = masses(n, m.keep), np.unique(first, return_inverse=True)
        # Every token has one after it, so the pairs that a rare word begins, which are all here, are as many as the word.
        times, used, after = (np.bincount(same, x, len(words)) for x in (n, mass, seen + np.uint64(1)))
        frequent = words < RARE
        number = words[frequent].astype(np.int64)
        times[frequent], used[frequent], after[frequent] = m.common.counts[number], 0, 0
        backoff = backoff_weights(times, used, after, m.size)
        backoff[frequent] = m.backoff[number]
        # Pairs not found are taken for unseen, so what is found corrects that.
        gain = np.log10(mass / (times[same] + 1) / (seen + 1.0) * m.size) - backoff[same]
        order = np.argsort(keys := pair_keys(first, second))
        keys, gain = np.r_[keys[order], np.uint64(0)], np.r_[gain[order], 0.0]
        # The task has counted frequent words itself. The last entry is for what isn't found.
        rare, base, weight = np.r_[words[~frequent], np.uint64(0)], np.r_[np.log10(times[~frequent] + 1), 0.0], np.r_[backoff[~frequent], 0.0]
        out = []
        for block in asked["data"]:
            a, b, doc, n = unpack([block], 4)
            wanted = pair_keys(a, b)
            pair, word = np.searchsorted(keys[:-1], wanted), np.searchsorted(rare[:-1], a)
            pair[keys[pair] != wanted], word[rare[word] != a] = len(keys) - 1, len(rare) - 1
            ids, text = np.unique(doc.view(np.int64), return_inverse=True)
            sums = (np.bincount(text, n * x) for x in (base[word], gain[pair] + weight[word], word < len(rare) - 1))
            out.append(np.stack([ids.view(np.float64), *sums]))
        found = np.concatenate([np.empty((4, 0)), *out], axis=1)
        return deal((mix(found[0].view(np.uint64)) % np.uint64(m.parts)).astype(np.int64), *found)

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        """The sums of each document over all parts of the table."""
        doc, *sums = unpack(rows["data"], 4)
        ids, text = np.unique(doc.view(np.int64), return_inverse=True)
        base, gain, known = (np.bincount(text, x.view(np.float64)) for x in sums)
        return pd.DataFrame({"doc_id": ids, "base": base, "gain": gain, "known": known.astype(np.int64)})

    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    blocks, answer = "part long, data binary", "doc_id long, base double, gain double, known long"
    asked = texts.mapInPandas(open_pairs, blocks).groupBy("part")
    found = asked.cogroup(model.table.groupBy("part")).applyInPandas(look_up, blocks).groupBy("part").applyInPandas(add_up, answer)
    parts = texts.mapInPandas(common_part, "doc_id long, base double, gain double, known long, tokens long, texts int")
    parts = parts.unionByName(found.withColumns({"tokens": F.lit(0).cast("long"), "texts": F.lit(0)}))
    sums = parts.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("base", "gain", "known", "tokens")), F.sum("texts").cast("int").alias("texts"))
    each = sums.withColumn("row", F.explode(F.sequence(F.lit(1), "texts")))
    base = (F.col("base") - F.col("tokens") * float(np.log10(model.size))) / F.col("texts")
    whole = lambda name: (F.col(name) / F.col("texts")).cast("long")
    doc_id = F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id")
    return each.select(doc_id, whole("tokens").alias("n_tokens"), whole("known").alias("n_known"), base.alias("base_score"), (base + F.col("gain") / F.col("texts")).alias("score"))


def language_report(documents: DataFrame) -> DataFrame:
    """Score every document with a model of those that are not held out."""
    model = train(documents.where(~held_out()))
    scored = score(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
