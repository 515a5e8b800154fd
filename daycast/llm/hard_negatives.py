"""Hard negatives for training embeddings, by exact integer scores.

A row's score is the inner product of its vector with the anchor's. The angle
between two vectors is at least the difference of their angles to a third one and
at most the sum, so stored angles to a few reference directions, with the
vectors' lengths, bound every score. The bounds are widened by more than any
rounding error. Rows are sorted by their angle to the nearest reference, which
makes those that can still matter to an anchor one window each; only rows in
windows that overlap what an anchor needs are scored, as whole numbers.

Anchors are few and are taken in blocks of bounded size. Each task keeps the best
rows of its part of the table for every anchor of the block, and these are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daycast.session import new_job_dir

#: Bytes of anchor vectors that are sent to every task at once.
ANCHOR_BYTES = 8_000_000
#: Reference directions.
REFERENCES = 16
#: Rows and anchors that are scored in one step.
ROWS, ANCHORS = 4096, 512
#: No angle is off by more than this, in radians.
SLACK = 1e-6
#: Squared lengths from here on would not leave room for a score in 64 bits.
TOO_LONG = 2.0**62
#: Below all scores.
NONE = -(2**62)


class Vectors(NamedTuple):
    """Rows with whole-number vectors."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    length: np.ndarray

    def take(self, at) -> Vectors:
        return Vectors(*(part[at] for part in self))


def whole_vectors(rows: pd.DataFrame, width: int) -> Vectors:
    """Each component as floor(256 * x); shorter vectors end with zeros."""
    x = np.zeros((len(rows), width))
    for row, v in zip(x, rows["embedding"], strict=True):
        row[: len(v)] = v
    x = np.floor(256 * x)
    return Vectors(rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64), x, np.linalg.norm(x, axis=1))


def angles(vectors: Vectors, references: np.ndarray) -> np.ndarray:
    """The angle of each vector to each reference, a unit vector."""
    cosine = vectors.x @ references.T / np.maximum(vectors.length, 1)[:, None]
    return np.arccos(np.clip(cosine, -1, 1))


def windows(angle: np.ndarray, length: np.ndarray, sorted_angles: np.ndarray, shortest: float, longest: float, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which sorted rows may score from ``least`` to ``most`` with each anchor: first row and row after the last.

    ``angle`` is that of each anchor to the reference of the rows, whose lengths
    lie between ``shortest`` and ``longest``.
    """

    def ratio(score: np.ndarray, one: float, other: float) -> np.ndarray:
        # The row's length that makes the bound widest, whatever the sign.
        size = length * np.where(score > 0, one, other)
        return np.divide(score, size, out=np.where(score > 0, np.inf, -np.inf) + 0 * size, where=size > 0)

    # Wide enough for a score of ``least``: the angles differ by at most ``near``.
    top = ratio(least.astype(float), longest, shortest)
    near = np.where(top > 1 + SLACK, -1.0, np.arccos(np.clip(top, -1, 1)) + SLACK)
    # So narrow that even the sum of the angles scores more than ``most``.
    low = ratio(most.astype(float), shortest, longest)
    close = np.where(low >= 1, -1.0, np.arccos(np.clip(low, -1, 1)) - SLACK)
    first = np.searchsorted(sorted_angles, np.maximum(angle - near, close - angle) - SLACK)
    last = np.searchsorted(sorted_angles, angle + near + SLACK, "right")
    # Without a length the score is 0.
    still = (length * longest == 0) | (shortest == 0)
    empty = (top > 1 + SLACK) & ~still
    return np.where(still, 0, first), np.where(empty, 0, np.where(still, len(sorted_angles), last))


def scores(a: Vectors, b: Vectors) -> np.ndarray:
    """Exact inner products: in the narrowest kind of number that holds every partial sum."""
    largest = a.length.max(initial=0) * b.length.max(initial=0) * (1 + 1e-9)
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    return a.x.astype(kind) @ b.x.T.astype(kind)


class Best:
    """The best rows of several lists so far: highest score first, then smallest id."""

    def __init__(self, lists: int, size: int):
        self.score = np.full((lists, size), NONE, np.int64)
        self.ids = np.full((lists, size), np.iinfo(np.int64).max)

    def beats(self, where: np.ndarray, score: np.ndarray, ids: np.ndarray) -> np.ndarray:
        worst = self.score[where, -1]
        return (score > worst) | ((score == worst) & (ids < self.ids[where, -1]))

    def add(self, where: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        touched, place = np.unique(where, return_inverse=True)
        size = self.score.shape[1]
        at = np.r_[np.repeat(np.arange(len(touched)), size), place]
        score, ids = np.r_[self.score[touched].ravel(), score], np.r_[self.ids[touched].ravel(), ids]
        order = np.lexsort((ids, -score, at))
        at = at[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        kept = order[rank < size]
        self.score[touched], self.ids[touched] = score[kept].reshape(-1, size), ids[kept].reshape(-1, size)

    def table(self) -> pd.DataFrame:
        place, rank = np.nonzero(self.score > NONE)
        return pd.DataFrame({"list": place, "score": self.score[place, rank], "id": self.ids[place, rank]})


class Block(NamedTuple):
    """Some anchors, and what they look for: the best ``keep`` rows with a score between the bounds of each list."""

    anchors: Vectors
    references: np.ndarray
    same_label: bool
    low: np.ndarray  # (anchors, lists of an anchor)
    high: np.ndarray
    keep: int


def search(batches: Iterator[pd.DataFrame], block: Block) -> Iterator[pd.DataFrame]:
    """The best rows of all batches for each list of a block: ``list``, ``score``, ``id``."""
    anchors, (n, lists) = block.anchors, block.low.shape
    best, own = Best(n * lists, block.keep), angles(anchors, block.references)
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            rows = whole_vectors(batch.iloc[start : start + ROWS], anchors.x.shape[1])
            angle = angles(rows, block.references)
            nearest = np.argmin(angle, axis=1)
            angle = angle[np.arange(len(rows.ids)), nearest]
            order = np.lexsort((angle, nearest))
            cuts = np.flatnonzero(np.r_[True, np.diff(nearest[order]) > 0, True])
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                _score_cell(block, best, own[:, nearest[order[a]]], rows.take(order[a:b]), angle[order[a:b]])
    yield best.table()


def _score_cell(block: Block, best: Best, own: np.ndarray, rows: Vectors, angle: np.ndarray) -> None:
    n, lists = block.low.shape
    worst = best.score[:, -1].reshape(n, lists)
    least, most = np.maximum(block.low, worst).min(axis=1), block.high.max(axis=1)
    first, last = windows(own, block.anchors.length, angle, rows.length.min(), rows.length.max(), least, most)
    open_anchors = np.flatnonzero((first < last) & (most >= least))
    for a in range(0, len(open_anchors), ANCHORS):
        at = open_anchors[a : a + ANCHORS]
        low, high = first[at].min(), last[at].max()
        part, some = rows.take(slice(low, high)), block.anchors.take(at)
        score = scores(some, part)
        fits = (score >= least[at, None]) & (score <= most[at, None]) & ((some.labels[:, None] == part.labels) == block.same_label)
        i, j = np.nonzero(fits & (some.ids[:, None] != part.ids))
        score = score[i, j].astype(np.int64)
        for k in range(lists):
            where = at[i] * lists + k
            mine = np.flatnonzero((score >= block.low[at[i], k]) & (score <= block.high[at[i], k]))
            mine = mine[best.beats(where[mine], score[mine], part.ids[j[mine]])]
            if len(mine):
                best.add(where[mine], score[mine], part.ids[j[mine]])


def usable(embeddings: DataFrame) -> DataFrame:
    """The rows that can be scored: with an id, a label and a finite vector that isn't too long."""
    rows = embeddings.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    size = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + (x * 256.0) * (x * 256.0))
    return rows.where(known).where(sound).where(size < TOO_LONG)


def _merged(rows: DataFrame, block: Block) -> DataFrame:
    """The best rows of each list over all tasks, with their ``rank`` from 1."""
    shared = rows.sparkSession.sparkContext.broadcast(block)
    found = rows.mapInPandas(lambda batches: search(batches, shared.value), "list long, score long, id long")
    rank = F.row_number().over(Window.partitionBy("list").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= block.keep)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Hard negatives of all anchors: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``embeddings`` have ``vec_id``, ``label`` and ``embedding``. An anchor's
    positives are the best other rows of its label. A positive's negatives are the
    best rows of other labels whose score is between the two percentages of its
    own. Ties go to the smaller id. Anchors without positives, and positives
    without negatives, have no rows.

    Rows with a null label or vector, with a null or non-finite component, or too
    long for a 64-bit score take no part. An id that rows repeat is never its own
    partner, and as an anchor the least of these rows counts.
    """
    rows, spark = usable(embeddings), embeddings.sparkSession
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.*")
    width, count = rows.agg(F.max(F.size("embedding"))).first()[0] or 1, anchors.count()
    blocks = 1 + 8 * width * count // ANCHOR_BYTES
    folder, schema = new_job_dir(spark, "hard-negatives"), "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for number in range(blocks):
        # A block has a bounded number of anchors, whatever the size of the table.
        some = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).orderBy("vec_id").toPandas()
        taken = whole_vectors(some, width)
        references = taken.x[taken.length > 0][:: max(1, len(some) // REFERENCES)][:REFERENCES]
        references = references / np.linalg.norm(references, axis=1, keepdims=True) if len(references) else np.eye(1, width)
        everything = np.full((len(some), 1), 2**62)
        best = _merged(rows, Block(taken, references, True, -everything + 1, everything, positives)).toPandas().sort_values(["list", "rank"])
        at, place, score = best["list"].to_numpy(), best["rank"].to_numpy() - 1, best["score"].to_numpy()
        low, high = np.ones((len(some), positives), np.int64), np.zeros((len(some), positives), np.int64)
        # Whole-number bounds of: window[0] * positive <= 100 * negative <= window[1] * positive.
        low[at, place], high[at, place] = [-(-window[0] * int(s) // 100) for s in score], [window[1] * int(s) // 100 for s in score]
        found = _merged(rows, Block(taken, references, False, low, high, negatives))
        known = spark.createDataFrame(pd.DataFrame({"of": at * positives + place, "anchor_id": taken.ids[at], "positive_id": best["id"].to_numpy(), "positive_score": score}), "of long, anchor_id long, positive_id long, positive_score long")
        joined = found.join(known, F.col("list") == F.col("of"))
        joined.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{folder}/block={number}")
    return spark.read.schema(schema).parquet(*[f"{folder}/block={number}" for number in range(blocks)])
