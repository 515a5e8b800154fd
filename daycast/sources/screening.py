"""Find declaration lines whose price is out of all proportion for their key.

A key's typical price is the exact median of its finite prices above zero. An
approximate quantile first brackets it, so only the few distinct prices in the
bracket are sorted per key, however many lines a key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

#: A price this many times the typical one is set aside.
OUT_OF_PROPORTION = 1000.0
_INFINITE = float("inf")


def typical_prices(lines: DataFrame) -> DataFrame:
    """``(of, typical)``: the median price of each key ``of`` that has a finite price above zero."""
    usable = lines.where((F.col("price") > 0) & (F.col("price") < F.lit(_INFINITE))).select("key", "price")
    near = usable.groupBy(F.col("key").alias("of")).agg(
        F.percentile_approx("price", [0.495, 0.505], 10_000).alias("near"), F.count("*").alias("n")
    )
    # Prices below the bracket only count; they share the null price, which sorts first.
    price = F.when(F.col("price") >= F.col("near")[0], F.col("price"))
    placed = usable.join(near, F.col("key").eqNullSafe(F.col("of"))).where(F.col("price") <= F.col("near")[1])
    counts = placed.groupBy("of", "n", price.alias("price")).agg(F.count("*").alias("lines"))
    upto = F.sum("lines").over(Window.partitionBy("of", "n").orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.withColumn("upto", upto)
    lower = F.min(F.when(F.col("upto") > F.floor((F.col("n") - 1) / 2), F.col("price")))
    upper = F.min(F.when(F.col("upto") > F.floor(F.col("n") / 2), F.col("price")))
    return ranked.groupBy("of").agg(((lower + upper) / 2).alias("typical"))


def screened(lines: DataFrame, typical: DataFrame) -> DataFrame:
    """The lines with their key's ``typical`` price and whether they are ``set_aside``.

    Infinite prices are always set aside; keys without a typical price lose no others.
    """
    size = F.abs("price")
    aside = (size == F.lit(_INFINITE)) | (size > F.lit(OUT_OF_PROPORTION) * F.col("typical"))
    joined = lines.join(typical, F.col("key").eqNullSafe(F.col("of")), "left").drop("of")
    return joined.withColumn("set_aside", F.coalesce(aside, F.lit(False)))
