"""Join all documents whose sets of word shingles have a Jaccard similarity of 3/4 or more.

The universe of shingles is partitioned by hash into segments, more of them for
larger sets. Two similar sets of r and s shingles differ in at most (r + s) / 7
of them, so of any (r + s) // 7 + 1 segments that hold shingles of a set, at
least one is equal in both. A document is therefore indexed by the contents of
that many segments, and the cheapest are taken first: those with the most
shingles that few documents have. All documents order them alike, so two similar
ones always meet. A document that fills too few segments is also indexed by the
neighbourhood of each, its contents with any one shingle left out, which counts
for two differences.

Each segment's documents gather around the one with the smallest id, and a group
around one document is compared in blocks of bounded size: first by small
sketches, which rule out most pairs for certain, then exactly, as sets of 64-bit
hashes. Only the texts that are left for the second step are moved.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daycast.llm.bit_table import bit_table, may_contain
from daycast.llm.components import connected_components
from daycast.llm.text import mix, pieces, shingle_sets
from daycast.session import ensure_checkpoint_dir

#: Share of the documents from which on a shingle is frequent; there are at most (mean set size / share) of them.
FREQUENT = 0.001
#: Segments per shingle of the largest set in a size band.
SEGMENTS = 0.36
#: Characters of text that one task compares with as many others.
BLOCK_CHARS = 8_000_000
#: Sketches that one task compares with as many others.
BLOCK_SKETCHES = 5000
#: About as many characters of text stand behind each shingle; only the sizes of blocks and packs depend on it.
CHARS_PER_SHINGLE = 7
#: 64-bit words of the sketches that bound how much two sets differ.
SKETCH = 32


def similar(r: int, s: int, shared: int) -> bool:
    return 4 * shared >= 3 * (r + s - shared)


def _cheapest(contents: np.ndarray, rare: np.ndarray, number: int) -> np.ndarray:
    """The first entries in an order that all documents share: the most rare shingles first, then by hash."""
    order = ((255 - np.minimum(rare, 255)).astype(np.uint64) << np.uint64(56)) | (contents >> np.uint64(8))
    return contents[np.argpartition(order, number - 1)[:number]] if number < len(order) else contents


def _segments(value: np.ndarray, rare: np.ndarray, band: int, differences: int) -> np.ndarray:
    """The contents of segments by which a set is indexed among those of a size band."""
    tag = np.uint64(band)
    if band < 5:  # small sets: each shingle is a segment
        return _cheapest(mix(value + tag), rare, differences + 1)
    segment = (value >> np.uint64(32)) % np.uint64(np.ceil(SEGMENTS * 2 ** (band + 1)))
    order = np.argsort(segment.astype(np.uint32), kind="stable")
    segment, value = segment[order], value[order]
    start = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
    whole = np.add.reduceat(value, start)
    contents = mix(whole + tag)
    if len(start) > differences:
        return _cheapest(contents, np.add.reduceat(rare[order], start), differences + 1)
    size = np.diff(np.r_[start, len(value)])
    without = mix((np.repeat(whole, size) - value)[np.repeat(size > 1, size)] + tag)
    found = [contents, without]
    if len(start) + (size > 1).sum() <= differences:
        found.append(mix(value + tag))
    return np.concatenate(found)


def index_entries(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """All entries of a set: with sets up to its own band, and with larger ones in the next band."""
    n = len(shingles)
    if not n:
        return np.empty(0, np.int64)
    band = n.bit_length() - 1
    largest, end = 4 * n // 3, 2 ** (band + 1)
    value, rare = mix(shingles), (~_members(shingles, frequent)).astype(np.int64)
    found = [_segments(value, rare, band, (n + min(largest, end - 1)) // 7)]
    if largest >= end:
        found.append(_segments(value, rare, band + 1, (n + largest) // 7))
    return np.concatenate(found).view(np.int64)


def _members(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    return of[np.minimum(np.searchsorted(of, values), len(of) - 1)] == values if len(of) else np.zeros(len(values), bool)


def _common(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shingles that a share of the documents of a piece have, with their counts; equal sets count once."""
    for rows in pieces(batches, chars=8_000_000):
        sets = {s.tobytes(): s for s in shingle_sets(rows["text"])}
        values = np.sort(np.concatenate([*sets.values(), np.empty(0, np.uint64)]))
        start = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])
        count = np.diff(np.r_[start, len(values)])
        often = count >= max(3, FREQUENT * len(sets) / 2)
        yield pd.DataFrame({"shingle": values[start][often].view(np.int64), "n": count[often]})


def frequent_shingles(documents: DataFrame) -> np.ndarray:
    """The shingles that a share of ``FREQUENT`` of all documents have: few, whatever the size of the corpus.

    They only decide which segments are cheap, never which documents are similar.
    """
    total = documents.count()
    counts = documents.select("text").mapInPandas(_common, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= max(3.0, FREQUENT * total)).select("shingle").toPandas()["shingle"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def _indexer(frequent) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first: dict[bytes, int] = {}  # of the sets that this task has met
        for rows in pieces(batches):
            out = []
            for doc_id, s in zip(rows["doc_id"], shingle_sets(rows["text"]), strict=True):
                key = mix(s + np.arange(len(s), dtype=np.uint64))
                twin = first.setdefault(np.array([key.sum(), np.bitwise_xor.reduce(key)]).tobytes(), doc_id) if len(s) else doc_id
                alone = twin != doc_id or not len(s)
                out.append((doc_id, len(s), twin, None if alone else sketches([s]).tobytes(), None if alone else index_entries(s, frequent.value)))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "twin", "sketch", "entries"])

    return index


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Bits that tell whether an odd number of a set's shingles fall on them.

    Each shingle in which two sets differ changes one bit, so they differ in
    at least as many shingles as bits.
    """
    bits = np.zeros((len(sets), 64 * SKETCH), np.uint8)
    for row, s in zip(bits, sets, strict=True):
        row[:] = np.bincount((s >> np.uint64(20)).astype(np.int64) % (64 * SKETCH), minlength=64 * SKETCH) & 1
    return np.packbits(bits, axis=1).view(np.uint64)


def may_link(size: np.ndarray, bits: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
    """Those of the others that sizes and sketches don't rule out as similar to set ``i``."""
    others = others[(others != i) & (4 * np.minimum(size[others], size[i]) >= 3 * np.maximum(size[others], size[i]))]
    for part in (slice(0, 4), slice(0, SKETCH)):  # a few words settle most
        others = others[7 * np.bitwise_count(bits[others, part] ^ bits[i, part]).sum(axis=1, dtype=np.int64) <= size[others] + size[i]]
    return others


def group_links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each set, the smallest one that it reaches by links between ``left`` and ``right``.

    Pairs that are already connected needn't be compared.
    """
    size, bits = np.array([len(s) for s in sets]), sketches(sets)
    root = np.arange(len(sets))
    for i in left:
        for j in may_link(size, bits, i, right[root[right] != root[i]]):
            if root[i] != root[j] and similar(size[i], size[j], np.count_nonzero(_members(sets[i], sets[j]))):
                low, high = sorted((root[i], root[j]))
                root[root == high] = low
    return root


def _block_pairs(members: DataFrame, weight: Column, limit: int, packs: int) -> DataFrame:
    """Deal the members around each ``hub`` to blocks of about ``limit`` weight, and each block to all pairs that it is in.

    A pair of blocks is a ``pack`` of its own. Hubs with a single block share
    ``packs`` packs, since each call for a pack has a cost.
    """
    blocks = members.groupBy("hub").agg(F.ceil(F.sum(weight) / limit).alias("blocks"))
    dealt = members.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    pairs = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = pairs.withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with"))
    pack = F.when(F.col("blocks") > 1, F.xxhash64("hub")).otherwise(F.pmod(F.xxhash64("hub"), F.lit(packs)))
    return placed.withColumn("pack", pack).drop("blocks", "with")


def _hubs(rows: pd.DataFrame) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per hub of a pack that is sorted by hub: its first row, the row after its last, and the two blocks to compare."""
    hub, block, low, high = (rows[c].to_numpy() for c in ("hub", "block", "low", "high"))
    cuts = np.flatnonzero(np.r_[True, hub[1:] != hub[:-1], True])
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield a, b, np.flatnonzero(block[a:b] == low[a]), np.flatnonzero(block[a:b] == high[a])


def _promising(rows: pd.DataFrame) -> pd.DataFrame:
    """The members that sketches leave a partner."""
    rows = rows.sort_values("hub", kind="stable")
    sizes, sketch = rows["n_shingles"].to_numpy(), np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), SKETCH)
    kept = np.zeros(len(rows), bool)
    for a, b, left, right in _hubs(rows):
        size, bits, stays = sizes[a:b], sketch[a:b], kept[a:b]
        for i in left:
            partners = may_link(size, bits, i, right[~stays[right]] if stays[i] else right)
            stays[partners] = True
            stays[i] |= len(partners) > 0
    return rows.loc[kept, ["doc_id", "hub"]]


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents with their texts compressed: equal texts stay equal."""
    for rows in batches:
        yield rows.assign(text=[zlib.compress(text.encode(), 6) for text in rows["text"]])


def _held(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The compressed texts of the documents with these ids, and of a few others.

    One function sorts out and compresses: with two, each task would keep two Python workers, and their memory.
    """
    table = bit_table(ids)

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _packed(rows[may_contain(table, rows["doc_id"])] for rows in batches)

    return documents.where("doc_id is not null and length(text) > 0").select("doc_id", "text").mapInPandas(held, "doc_id long, text binary")


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["hub", "doc_id"], kind="stable")
    # A document may stand around several hubs of a pack.
    place, packed = pd.factorize(rows["text"])
    sets = shingle_sets(zlib.decompress(text).decode() for text in packed)
    root = np.concatenate([a + group_links([sets[k] for k in place[a:b]], left, right) for a, b, left, right in _hubs(rows)])
    ids = rows["doc_id"].to_numpy()
    linked = root != np.arange(len(rows))
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})


def similar_documents(documents: DataFrame) -> DataFrame:
    """Groups of similar documents: one row per document.

    ``doc_id``; ``n_shingles``, the size of its set; ``component_id``, the
    smallest id that it reaches by links, itself included. Null, empty and
    blank texts have no shingles and no links. Rows that repeat an id are one
    document in the groups. No link between different texts is lost.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    texts = documents.select("doc_id", "text")
    frequent = spark.sparkContext.broadcast(frequent_shingles(texts))
    indexed = texts.mapInPandas(_indexer(frequent), "doc_id long, n_shingles long, twin long, sketch binary, entries array<long>").checkpoint()
    # A running minimum needs no memory, however many documents share an entry.
    running = Window.partitionBy("entry").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    entries = indexed.select("doc_id", F.explode("entries").alias("entry"))
    around = entries.select("doc_id", F.first("doc_id").over(running).alias("hub")).where("doc_id != hub").distinct().checkpoint()
    members = around.unionByName(around.select(F.col("hub").alias("doc_id"), "hub").distinct())
    sketched = members.join(indexed.where("sketch is not null").select("doc_id", "n_shingles", "sketch"), "doc_id")
    packs = 1 + members.count() // BLOCK_SKETCHES
    promising = _block_pairs(sketched, F.lit(1), BLOCK_SKETCHES, packs).groupBy("pack", "low", "high").applyInPandas(_promising, "doc_id long, hub long").distinct().checkpoint()
    # Blocks are dealt by ids and set sizes, so that texts move twice only: to their ids, and to their packs.
    sized = promising.join(indexed.select("doc_id", "n_shingles").distinct(), "doc_id").checkpoint()
    limit = BLOCK_CHARS // CHARS_PER_SHINGLE
    # Half a block on average, for packs vary with the lengths of the texts.
    packs = 1 + 2 * (sized.agg(F.sum("n_shingles")).first()[0] or 0) // limit
    placed = _block_pairs(sized, F.col("n_shingles"), limit, packs).drop("n_shingles")
    held = _held(texts, promising.select("doc_id")).repartition("doc_id").distinct()
    links = held.join(placed, "doc_id").groupBy("pack", "low", "high").applyInPandas(_compare, "a long, b long")
    twins = indexed.where("twin != doc_id").select(F.col("doc_id").alias("a"), F.col("twin").alias("b"))
    groups = connected_components(links.unionByName(twins)).withColumnRenamed("node", "doc_id")
    return indexed.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
