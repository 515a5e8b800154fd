"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction, and a vector lies in the caps of the directions that it
points to most closely. Close vectors share caps; vectors that share none are
never compared. The directions are the sums of one random code vector for each half of
the coordinates, so a vector's caps can be listed from its products with the few
code vectors of the two halves instead of with all directions.

Equal vectors are compared once for all. A cap with more vectors than one task
should compare is dealt to blocks, and the tasks compare pairs of blocks. A pair
that shares several caps counts in the first of them only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.llm.components import connected_components
from daycast.session import ensure_checkpoint_dir

#: Caps in which each vector lies.
CAPS = 24
#: Vectors in a cap, on average.
CAP_SIZE = 64
#: Vectors of a block; larger caps are compared by pairs of blocks.
BLOCK = 1000
#: Entries of smaller caps that are compared in one call.
PACK = 20_000


def codebook(size: int, width: int, seed: int) -> np.ndarray:
    """Random unit vectors, as rows."""
    code = np.random.default_rng(seed).normal(size=(size, width))
    return code / np.linalg.norm(code, axis=1, keepdims=True)


def caps(vectors: np.ndarray, first: np.ndarray, second: np.ndarray, number: int = CAPS) -> np.ndarray:
    """For each unit vector, the ``number`` directions with the largest products: its caps, one row per vector.

    A direction is among them only if fewer than ``number`` pairs of code
    vectors are closer in both halves, so few pairs need to be summed up.
    """
    half = first.shape[1]
    number = min(number, len(first) * len(second))
    (a, rows), (b, columns) = (_closest(v @ code.T, number) for v, code in ((vectors[:, :half], first), (vectors[:, half:], second)))
    i, j = np.nonzero(np.outer(np.arange(1, a.shape[1] + 1), np.arange(1, b.shape[1] + 1)) <= number)
    best = np.argpartition(-(a[:, i] + b[:, j]), number - 1, axis=1)[:, :number]
    each = np.arange(len(vectors))[:, None]
    return np.sort(rows[each, i[best]].astype(np.int64) * len(second) + columns[each, j[best]], axis=1)


def _closest(products: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest products of each row, in falling order, and their places."""
    number = min(number, products.shape[1])
    at = np.argpartition(-products, number - 1, axis=1)[:, :number]
    at = np.take_along_axis(at, np.argsort(-np.take_along_axis(products, at, axis=1), axis=1, kind="stable"), axis=1)
    return np.take_along_axis(products, at, axis=1), at


def code_vectors(total: int) -> int:
    """Code vectors of each half for a table of ``total`` vectors: the directions grow with it, which keeps the caps equally full."""
    return max(16, math.isqrt(CAPS * total // CAP_SIZE) + 1)


def unit_vectors(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors of length 1 in double precision, shorter ones filled up with zeros."""
    x = np.zeros((len(vectors), width))
    for row, v in zip(x, vectors, strict=True):
        row[: len(v)] = v
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _shares_earlier(lists: list[np.ndarray], i: np.ndarray, j: np.ndarray, cap: int) -> np.ndarray:
    """Which pairs of rows share a cap before ``cap``."""
    width = max(len(c) for c in lists)
    table = np.full((len(lists), width), -1)
    for row, c in zip(table, lists, strict=True):
        row[: len(c)] = c
    earlier = (table >= 0) & (table < cap)
    one, other = np.where(earlier, table, -1), np.where(earlier, table, -2)
    step = 1 + 10_000_000 // width**2
    parts = [(one[i[a : a + step], :, None] == other[j[a : a + step], None, :]).any(axis=(1, 2)) for a in range(0, len(i), step)]
    return np.concatenate([*parts, np.empty(0, bool)])


def linked_pairs(x: np.ndarray, lists: list[np.ndarray], blocks: np.ndarray, cap: int, low: int, high: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors from two blocks whose cosine is ``least`` or more and for which ``cap`` is the first that they share."""
    a, b = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
    i, j = np.nonzero(x[a] @ x[b].T >= least)
    i, j = a[i], b[j]
    if low == high:
        i, j = i[i < j], j[i < j]
    if not len(i):
        return i, j
    # The first caps of both settle most pairs; only the others need a look at all.
    head = np.array([c[0] for c in lists])
    mine = (head[i] == cap) | (head[j] == cap)
    rest = np.flatnonzero(~mine & (head[i] != head[j]))
    mine[rest] = ~_shares_earlier(lists, i[rest], j[rest], cap)
    return i[mine], j[mine]


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches by the pairs."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            return root


def near_duplicates(embeddings: DataFrame, least: float = 0.98, seed: int = 11) -> DataFrame:
    """Links between vectors of one label with a cosine of ``least`` or more.

    One row per vector: ``vec_id``; ``n_links``, how many others it is linked
    to directly; ``component_id``, the smallest id that it reaches by links,
    itself included; and ``kept``, whether that is its own. Null labels and
    vectors, zero vectors and those with null or non-finite components are
    linked with nothing. Nearly all links are found, and none below ``least``.
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    sound = F.col("label").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & (norm > 0) & (norm < float("inf"))
    # Ids may repeat in odd tables: the smallest of a class stands for it, and its rows are counted.
    usable = rows.where(F.coalesce(sound, F.lit(False)))
    classes = usable.groupBy("label", "v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    widest = classes.agg(F.max(F.size("v")), F.count("*")).first()
    width, total = widest[0] or 2, widest[1]
    half = max(width // 2, 1)
    codes = code_vectors(total)
    books = spark.sparkContext.broadcast((codebook(codes, half, seed), codebook(codes, max(width - half, 1), seed + 1)))
    # Vectors travel as they are stored, which is often in half the bytes of double precision.
    stored = embeddings.schema["embedding"].dataType.simpleString()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, second = books.value
        for batch in batches:
            for a in range(0, len(batch), 1000):
                part = batch.iloc[a : a + 1000]
                yield pd.DataFrame({"node": part["node"], "label": part["label"], "copies": part["copies"], "size": part["v"].str.len(), "stored": part["v"], "caps": list(caps(unit_vectors(part["v"], width), first, second))})

    listed = classes.mapInPandas(decode, f"node long, label long, copies long, size int, stored {stored}, caps array<long>").checkpoint()
    key = ["label", "size", "cap"]
    members = listed.withColumn("cap", F.explode("caps"))
    large = listed.select("label", "size", F.explode("caps").alias("cap")).groupBy(*key).count().where(F.col("count") > BLOCK).select(*key, F.ceil(F.col("count") / BLOCK).alias("blocks"))
    dealt = members.join(large, key, "left").withColumn("block", F.coalesce(F.pmod(F.xxhash64("node"), "blocks"), F.lit(0)))
    # Block k meets the blocks from k on: a vector goes to every pair of blocks that has its own.
    pairs = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1))).withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with"))
    # A pair of blocks is a group of its own; smaller caps share one, since each call has a cost.
    place = F.xxhash64(*key)
    packs = 1 + CAPS * total // PACK
    packed = pairs.withColumn("pack", F.when(F.col("blocks").isNull(), F.pmod(place, F.lit(packs))).otherwise(place))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(key, kind="stable")
        place = rows[key].to_numpy()
        cuts = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]).any(axis=1), True])
        copies, node, lists, blocks = rows["copies"].to_numpy(), rows["node"].to_numpy(), rows["caps"].to_numpy(), rows["block"].to_numpy()
        x, low, high = unit_vectors(rows["stored"], width), rows["low"].iloc[0], rows["high"].iloc[0]
        several = np.flatnonzero(np.diff(cuts) > 1)
        found = [np.add(linked_pairs(x[a:b], lists[a:b], blocks[a:b], place[a, 2], low, high, least), a) for a, b in zip(cuts[several], cuts[several + 1], strict=True)]
        i, j = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
        links = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
        hit = links > 0
        return pd.DataFrame({"node": node[hit], "links": links[hit].astype(np.int64), "other": node[_roots(len(rows), i, j)][hit]})

    found = packed.drop("blocks", "with").groupBy("pack", "low", "high").applyInPandas(compare, "node long, links long, other long").checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "other"))
    joined = classes.join(links, "node", "left").join(groups, "node", "left").select("label", "v", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    alone = rows.where(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    both = usable.join(joined, ["label", "v"]).select("vec_id", "n_links", "component_id").unionByName(alone)
    return both.withColumn("kept", F.col("vec_id") == F.col("component_id"))
