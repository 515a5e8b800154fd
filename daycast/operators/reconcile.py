"""Make forecasts of a hierarchy add up with the least weighted change.

Every node has a forecast of its own and an error that tells how far to trust it.
On the way up, a node learns what its children add up to and how certain that is,
and settles between that and its own forecast. On the way down, the difference
that is left at each node is shared among its children, more for those that are
less certain. Two passes give the exact least-squares solution, whatever the
number of nodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from daycast.operators.evaluation import null_safe_join


def reconcile(levels: Sequence[tuple[DataFrame, Sequence[str]]], at: Sequence[str] = ("step",)) -> list[DataFrame]:
    """Add ``reconciled`` to the nodes of each level, from the top down.

    ``levels`` gives each level's nodes and the columns that name them; those of
    a level are among those of the next. Nodes have ``at``, ``base`` and ``sse``,
    and every node of a level but the last has children. Each parent's
    ``reconciled`` is the sum of its children's, and the sum over all nodes of
    ``(reconciled - base)^2 / sse`` is least. A node with an ``sse`` of 0 keeps its
    ``base``, unless its children are as certain: then their sum holds. Null names
    are names.
    """
    nodes, names = levels[-1]
    # mean, spread: the node's best value and its squared error, as far as is known from below.
    risen = [nodes.withColumn("_mean", F.col("base")).withColumn("_spread", F.col("sse"))]
    for nodes, names in reversed(levels[:-1]):
        by = [*names, *at]
        sums = risen[0].groupBy(*by).agg(F.sum("_mean").alias("_sum"), F.sum("_spread").alias("_open"))
        both, total = null_safe_join(nodes, sums, by), F.col("sse") + F.col("_open")
        mean = F.when(total > 0, (F.col("_sum") * F.col("sse") + F.col("base") * F.col("_open")) / total).otherwise(F.col("_sum"))
        spread = F.when(total > 0, F.col("sse") * F.col("_open") / total).otherwise(F.lit(0.0))
        risen.insert(0, both.withColumn("_mean", mean).withColumn("_spread", spread))
    settled = [risen[0].withColumn("reconciled", F.col("_mean"))]
    for (_, names), below in zip(levels[:-1], risen[1:], strict=True):
        by = [*names, *at]
        left = settled[-1].select(*by, (F.col("reconciled") - F.col("_sum")).alias("_left"), F.col("_open").alias("_of"))
        share = F.when(F.col("_of") > 0, F.col("_left") * (F.col("_spread") / F.col("_of"))).otherwise(F.lit(0.0))
        settled.append(null_safe_join(below, left, by).withColumn("reconciled", F.col("_mean") + share).drop("_left", "_of"))
    return [level.drop("_mean", "_spread", "_sum", "_open") for level in settled]
