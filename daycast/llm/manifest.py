"""A manifest that proves for each document that a dataset holds it unchanged.

The rows of each source are the leaves of a Merkle tree, and the sources' roots
are the leaves of a last one. Every node is stored under its digest with the
digests of its children, so equal parts are stored once and a node can be looked
up by what it holds.

The proof of a leaf is found by descending from the root: the digits of its rank
tell which child to follow, and the children that are passed by are collected.
All leaves below a node share the way to it, so one request serves them until
their digits differ. Reversed, the way leads from the leaf back to the root.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daycast.session import new_job_dir

#: Children of a node.
FAN = 16
#: Columns of a leaf, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Leaves that one task numbers at a time, about.
RANGE_ROWS = 50_000

_SEGMENT = "array<struct<left: string, right: string>>"


def field(value: Column) -> Column:
    """A value as its UTF-8 length, a colon and itself; a null as a dash."""
    text = value.cast("string")
    return F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def digest(*parts: Column) -> Column:
    """The SHA-256 of all parts, one after the other, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def levels(size: int) -> int:
    """Levels of nodes above ``size`` leaves."""
    n = 0
    while size > 1:
        size, n = -(-size // FAN), n + 1
    return n


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``rank``, each row's place from 0 in its group, without ever sorting a group in one task."""
    spark, folder = rows.sparkSession, new_job_dir(rows.sparkSession, "ranks")
    # The written table fixes which rows lie in which range.
    parts = 1 + rows.count() // RANGE_ROWS
    rows.repartitionByRange(parts, group, *order).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    dealt = spark.read.parquet(folder)
    before = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(F.col(group).alias("_group"), "_range").agg(F.count("*").alias("_n"))
    starts = counts.select("_group", F.col("_range").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    placed = dealt.withColumn("_place", inside)
    joined = placed.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of")))
    return joined.withColumn("rank", F.col("_start") + F.col("_place") - 1).drop("_range", "_of", "_group", "_place", "_start")


def above(nodes: DataFrame) -> DataFrame:
    """The parents of nodes ``(tree, rank, digest)``, with their ``children`` in order."""
    entries = F.array_sort(F.collect_list(F.struct("rank", "digest")))
    runs = nodes.groupBy("tree", F.expr(f"rank div {FAN}").alias("rank")).agg(F.transform(entries, lambda x: x["digest"]).alias("children"))
    return runs.withColumn("digest", digest(F.array_join("children", "")))


class Manifest(NamedTuple):
    """A stored dataset manifest."""

    root: str | None  # None without rows
    leaves: DataFrame  # (leaf columns, source, rank)
    trees: DataFrame  # (source, tree, subroot, height), trees in the order of the sources
    records: DataFrame  # (digest, children)
    heights: tuple[int, int]  # levels of the last tree, and of the highest below it


def build(leaves: DataFrame) -> Manifest:
    """Store the trees of ``leaves``, which have ``source``, ``doc_id`` and ``leaf``.

    Within a source leaves ascend by ``doc_id``; rows that repeat an id follow
    each other by digest. A null source is one of its own, before all others.
    """
    spark = leaves.sparkSession
    folder = new_job_dir(spark, "manifest")
    ranked(leaves, "source", ["doc_id", "leaf"]).write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    ranked(leaves.groupBy("source").agg(F.count("*").alias("size")).withColumn("_all", F.lit(0)), "_all", ["source"]).drop("_all").write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources").withColumnRenamed("rank", "tree")
    count, largest = sources.agg(F.count("*"), F.max("size")).first()

    def grow(nodes: DataFrame, size: int, name: str) -> DataFrame:
        """Store all levels over ``nodes`` and return the roots of their trees."""
        tops = []
        for level in range(1, levels(size) + 1):
            # Trees that have come down to one node are done; its rank is 0 and it has no neighbour.
            tops.append(nodes.where(F.col("size") == 1))
            up = above(nodes.where(F.col("size") > 1))
            sizes = nodes.where("rank = 0 and size > 1").select(F.col("tree").alias("_tree"), F.ceil(F.col("size") / FAN).alias("size"))
            up.join(sizes, F.col("tree") == F.col("_tree")).drop("_tree").write.parquet(f"{folder}/records/{name}={level}")
            nodes = spark.read.parquet(f"{folder}/records/{name}={level}").select("tree", "rank", "digest", "size")
        for top in tops:
            nodes = nodes.unionByName(top)
        return nodes.select("tree", "digest")

    numbered = leaves.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    subroots = grow(numbered.select("tree", "rank", F.col("leaf").alias("digest"), "size"), largest or 0, "source")
    height = F.lit(0)
    for level in range(levels(largest or 0)):
        height = height + (F.col("size") > FAN**level).cast("int")
    trees = sources.join(subroots.withColumnRenamed("digest", "subroot"), "tree").select("source", "tree", "subroot", height.alias("height"))
    trees.write.parquet(f"{folder}/trees")
    trees = spark.read.parquet(f"{folder}/trees")
    top = grow(trees.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), F.col("subroot").alias("digest"), F.lit(count).cast("long").alias("size")), count, "last").first()
    stored = None
    for name, size in (("source", largest or 0), ("last", count)):
        for level in range(1, levels(size) + 1):
            part = spark.read.parquet(f"{folder}/records/{name}={level}").select("digest", "children")
            stored = part if stored is None else stored.unionByName(part)
    if stored is None:
        stored = spark.createDataFrame([], "digest string, children array<string>")
    return Manifest(top and top.digest, leaves, trees, stored.dropDuplicates(["digest"]), (levels(count), levels(largest or 0)))


def descend(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Follow requests ``(rank, digest, way, ...)`` to all children of their nodes.

    ``way`` collects, from the root down, the siblings to the left and right of
    each node that is passed.
    """
    opened = requests.join(records.withColumnRenamed("digest", "_node"), F.col("digest") == F.col("_node"))
    others = [c for c in requests.columns if c not in ("rank", "digest", "way")]
    each = opened.select(*others, "rank", "way", "children", F.posexplode("children").alias("_digit", "digest"))
    return each.select(*others, (F.col("rank") * FAN + F.col("_digit")).alias("rank"), "digest", F.concat("way", F.array(beside("children", F.col("_digit")))).alias("way"))


def beside(children: str, digit: Column) -> Column:
    """The digests left and right of one child, each side as one text."""
    left, right = F.slice(children, F.lit(1), digit), F.slice(children, digit + 2, F.greatest(F.size(children) - digit - 1, F.lit(0)))
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def proofs(manifest: Manifest) -> DataFrame:
    """The leaves with their source's ``subroot`` and ``way``: the siblings at each level, from the leaf up to the root."""
    trees, records = manifest.trees, manifest.records
    spark = trees.sparkSession
    nothing = F.array().cast(_SEGMENT)
    found = spark.range(1).select(F.lit(0).cast("long").alias("rank"), F.lit(manifest.root).alias("digest"), nothing.alias("way")).where("digest is not null")
    for _ in range(manifest.heights[0]):
        found = descend(found, records)
    starts = found.select(F.col("rank").alias("tree"), "way").join(trees, "tree").select("tree", F.lit(0).cast("long").alias("rank"), F.col("subroot").alias("digest"), "way", "height")
    # The last step of each descent is taken by the leaves themselves.
    requests = None
    for level in range(manifest.heights[1], 0, -1):
        entering = starts.where(F.col("height") == level)
        requests = entering if requests is None else descend(requests, records).unionByName(entering)
    leaves = manifest.leaves.join(trees.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    alone = leaves.where("height = 0").join(starts.select("tree", "way"), "tree")
    if requests is None:
        return alone.withColumn("way", F.reverse("way"))
    runs = requests.join(records.withColumnRenamed("digest", "_node"), F.col("digest") == F.col("_node")).select("tree", F.col("rank").alias("_run"), "way", "children")
    joined = leaves.where("height > 0").withColumn("_run", F.expr(f"rank div {FAN}")).join(runs, ["tree", "_run"])
    own = beside("children", F.pmod("rank", F.lit(FAN)).cast("int"))
    return joined.withColumn("way", F.concat("way", F.array(own))).drop("_run", "children").unionByName(alone).withColumn("way", F.reverse("way"))


def folded(leaf: Column, way: Column) -> Column:
    """The root that a leaf and the siblings on its way up give."""
    return F.aggregate(way, leaf, lambda node, side: digest(side["left"], node, side["right"]))


def verification_report(documents: DataFrame, received: str = "text") -> DataFrame:
    """Prove every document with the text that was received for it: one row per document.

    ``leaf``, ``subroot`` (of its source) and ``root`` are digests of the table
    itself, and ``proof_sha256`` is that of all siblings on the way from the leaf
    to the root. ``received`` names the column with the text to be checked;
    ``folded_root`` is what a leaf with this text and the stored siblings give,
    and ``verified`` tells whether it is the root. Any column may be null; an
    empty table has no root and no rows.
    """
    leaf = digest(*[field(F.col(c)) for c in FIELDS])
    other = digest(*[field(F.col(c)) for c in FIELDS[:-1]], field(F.col(received)))
    # Texts are read once; only digests move from here on.
    folder = new_job_dir(documents.sparkSession, "leaves")
    changed = F.when(~F.col(received).eqNullSafe(F.col("text")), other)
    documents.select("doc_id", "source", leaf.alias("leaf"), changed.alias("changed")).write.parquet(folder)
    manifest = build(documents.sparkSession.read.parquet(folder))
    siblings = F.array_join(F.transform("way", lambda side: F.concat(side["left"], side["right"])), "")
    root = F.lit(manifest.root).cast("string")
    start = F.coalesce("changed", "leaf")
    found = proofs(manifest).select("doc_id", "leaf", "subroot", root.alias("root"), F.sha2(siblings, 256).alias("proof_sha256"), folded(start, F.col("way")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
