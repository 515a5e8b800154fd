"""Shards that all hold the same mixture of sources.

Rows of each source are put in a seeded random order. A row's fractional rank
is its place in its source divided by the source's size, so ordering all rows
by it interleaves the sources in proportion, and any run of neighbouring rows
has the mixture of the whole. The order is cut into shards whose row counts
differ by one at most.

No task ever orders a whole source or the whole table: both orders are first
cut into ranges of the sort key, whose counts are summed up, and rows are only
numbered inside their range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers at a time, about.
RANGE_ROWS = 20_000


def _numbered(rows: DataFrame, group: list[str], part: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``, the row's number from 0 within ``group`` in the order of ``part`` and then ``order``."""
    counts = rows.groupBy(*group, part).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*[F.col(c).alias(f"_{c}") for c in [*group, part]], F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, part]]
    inside = Window.partitionBy(*group, part).orderBy(*order)
    return rows.withColumn("_place", F.row_number().over(inside)).join(starts, same).withColumn(name, F.col("_start") + F.col("_place") - 1).drop("_place", "_start", *[f"_{c}" for c in [*group, part]])


def proportional_shards(rows: DataFrame, keys: list[str], source: str = "source", shards: int = 16, seed: int = 7) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, from 0) to every row.

    ``keys`` name the columns whose seeded hash gives the random order within
    a source; rows equal in all of them may swap places. A null source is a
    source of its own. An empty table stays empty. The columns that this adds
    must not exist yet.
    """
    total = rows.count()
    ranges = max(1, -(-total // RANGE_ROWS))
    whole: Column = F.lit(total).cast("long")
    dealt = rows.withColumn("_draw", F.xxhash64(F.lit(seed), *keys))
    # The upper half of the hash, as a number from 0, cuts its range evenly.
    dealt = dealt.withColumn("_part", F.floor((F.shiftright("_draw", 32) + F.lit(2**31)) * ranges / F.lit(2**32)))
    sizes = rows.groupBy(F.col(source).alias("_source")).agg(F.count("*").alias("_size"))
    ranked = _numbered(dealt, [source], "_part", ["_draw", *keys], "_rank").drop("_part").join(sizes, F.col(source).eqNullSafe(F.col("_source")))
    mixed = ranked.withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_size")).drop("_source", "_rank", "_size")
    mixed = mixed.withColumn("_range", F.floor(F.col("_fraction") * ranges)).withColumn("_all", F.lit(0))
    placed = _numbered(mixed, ["_all"], "_range", ["_fraction", "_draw", *keys], "_position")
    shard = F.expr(f"_position * {shards} div {max(total, 1)}")
    first = F.ceil(shard * whole / F.lit(shards)).cast("long")
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_position") - first).drop("_draw", "_fraction", "_range", "_all", "_position")


def document_shards(documents: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """Deal documents out to shards by source: one row per document.

    ``size`` is the UTF-8 length of the text plus 1 and ``text_crc32`` its
    checksum; a null text counts as empty. The law that holds is ``rows``:
    row counts differ by one at most. Texts are only read to take their size
    and checksum and are never shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = proportional_shards(rows, ["doc_id", "size", "text_crc32"], "source", shards, seed)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
