"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: ``node``, ``component``.

    ``edges`` has two columns of node ids, in any order and with repetitions;
    only nodes with an edge are returned. Every turn hangs all larger
    neighbours of a node, and then its smaller ones, on the smallest of them,
    which keeps components and ends with one star each after few turns.
    Minima are pre-aggregated, so a node with very many neighbours is no
    burden, and each turn is checkpointed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    x, y = edges.columns
    links = edges.where(F.col(x) != F.col(y)).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct().checkpoint()
    while True:
        counts = links.agg(F.count("a"), F.count_distinct("a")).first()
        if counts[0] == counts[1] and links.join(links.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.unionByName(least.withColumnRenamed("m", "b")).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
