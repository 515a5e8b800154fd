"""Forecast every active series of the catalog, borrowing where its own history is too thin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from daycast.operators import holt_winters as HW
from daycast.operators import series as S
from daycast.plans.prepare import HORIZON, PERIOD, observations, prepared_packed, standard_calendar
from daycast.session import ensure_checkpoint_dir
from daycast.sources.tables import read_table


def catalog_series(packed: DataFrame, catalog: DataFrame, period: int = PERIOD) -> DataFrame:
    """The series from which each active catalog row is forecast: ``(series_key, source, values)``.

    ``source`` is the model type that suits the key's own series, if it was
    observed on days enough for two seasons. Otherwise it is ``chapter``: the mean
    series of the chapter's keys that can be forecast by themselves, scaled to the
    key's own mean value where it has one. Without such keys it is ``none``, and
    ``values`` is null. ``packed`` has ``values`` and ``seen`` per key.
    """
    enough = F.col("observed") >= 2 * period
    usable = lambda kind: enough & (S.status_column(kind, period) == "ok")
    source = F.when(usable("multiplicative"), F.lit("multiplicative")).when(usable("additive"), F.lit("additive"))
    positive = F.filter(F.arrays_zip("values", "seen"), lambda x: x["seen"] & (x["values"] > 0) & (x["values"] < float("inf")))
    mean = F.aggregate(positive, F.lit(0.0), lambda s, x: s + x["values"]) / F.nullif(F.size(positive), F.lit(0))
    own = packed.select(F.col("key").alias("series_key"), source.alias("source"), "values", mean.alias("own_mean"))
    listed = catalog.select("series_key", F.substring("hs_code", 1, 2).alias("chapter"), "active").join(own, "series_key", "left")
    days = listed.where(F.col("source") == "multiplicative").select("chapter", F.posexplode("values").alias("t", "value"))
    chapters = S.pack(days.groupBy("chapter", "t").agg(F.avg("value").alias("value")), ["chapter"], "value")
    level = F.aggregate("values", F.lit(0.0), lambda s, x: s + x) / F.size("values")
    chapters = chapters.select(F.col("chapter").alias("of"), F.col("values").alias("shared"), level.alias("level"))
    joined = listed.where("active").join(chapters, F.col("chapter") == F.col("of"), "left")
    scale = F.coalesce(F.col("own_mean") / F.col("level"), F.lit(1.0))
    borrowed = F.transform("shared", lambda x: x * scale)
    kind = F.coalesce("source", F.when(F.col("shared").isNotNull(), F.lit("chapter")), F.lit("none"))
    return joined.select("series_key", kind.alias("source"), F.when(F.col("source").isNotNull(), F.col("values")).otherwise(borrowed).alias("values"))


def catalog_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """31 forecasts for every active row of the catalog, with where they come from."""
    ensure_checkpoint_dir(spark)
    cal = standard_calendar()
    packed = prepared_packed(observations(spark, data_dir, within=cal), cal, ["key"], "additive", PERIOD, with_seen=True).checkpoint()
    chosen = catalog_series(packed, read_table(spark, data_dir, "series_catalog")).withColumn("status", F.lit("ok")).checkpoint()
    keys, parts = ["series_key", "source"], []
    for model_type, sources in (("multiplicative", ["multiplicative", "chapter"]), ("additive", ["additive"])):
        models = HW.fit_models(chosen.where(F.col("source").isin(sources)), keys, model_type, PERIOD, "grid", HORIZON)
        parts.append(HW.forecasts(models, keys))
    nothing = chosen.where(F.col("source") == "none").select(*keys, F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("step"))
    found = parts[0].unionByName(parts[1]).unionByName(nothing, allowMissingColumns=True)
    return found.select("series_key", "step", cal.future_day(F.col("step")).alias("day"), "source", "forecast")
