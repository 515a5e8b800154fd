"""Forecasts of code-origin pairs, commodity chapters and the total that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from daycast.operators import holt_winters as HW
from daycast.operators import series as S
from daycast.operators.reconcile import reconcile
from daycast.plans.prepare import HORIZON, PERIOD, observations, prepared_packed, standard_calendar
from daycast.session import ensure_checkpoint_dir

PAIR = ["hs_code", "origin"]
LEVELS = {"total": [], "chapter": ["chapter"], "pair": ["chapter", *PAIR]}


def hierarchy_series(packed: DataFrame) -> DataFrame:
    """The series of all nodes: pairs as they are, chapters and the total as sums of their pairs, day by day.

    ``packed`` has one row per pair; only those with status ``ok`` count. A
    chapter is the first two characters of the commodity code.
    """
    pairs = packed.where(F.col("status") == "ok").select(F.substring("hs_code", 1, 2).alias("chapter"), *PAIR, "values")
    days = pairs.select("chapter", F.posexplode("values").alias("t", "value")).groupBy("chapter", "t").agg(F.sum("value").alias("value"))
    total = days.groupBy("t").agg(F.sum("value").alias("value"))
    named = lambda rows, level: rows.withColumn("node", F.lit(level))
    sums = named(days, "chapter").unionByName(named(total, "total"), allowMissingColumns=True)
    summed = S.pack(sums, ["node", "chapter"], "value").drop("observed")
    return named(pairs, "pair").unionByName(summed, allowMissingColumns=True).withColumn("status", F.lit("ok"))


def reconciled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """31 additive forecasts per pair, chapter and total: each node's own, and the nearest ones that add up."""
    ensure_checkpoint_dir(spark)
    cal = standard_calendar()
    packed = prepared_packed(observations(spark, data_dir, PAIR, within=cal), cal, PAIR, "additive", PERIOD).checkpoint()
    keys = ["node", *LEVELS["pair"]]
    models = HW.fit_models(hierarchy_series(packed), keys, "additive", PERIOD, "grid", HORIZON)
    base = HW.forecasts(models, keys, cal.future_day, extra=["sse"]).withColumnRenamed("forecast", "base").checkpoint()
    nodes = [(base.where(F.col("node") == level), names) for level, names in LEVELS.items()]
    settled = reconcile(nodes)
    out = settled[0].unionByName(settled[1]).unionByName(settled[2])
    return out.select(F.col("node").alias("level"), "chapter", *PAIR, "step", "day", "base", "reconciled")
