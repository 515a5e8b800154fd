"""Keep stored forecast models current, fitting again only what has changed.

The model table holds the daily values that each model was fitted to. After new
declarations arrive, a key whose values are still the same keeps its model; all
others are fitted anew. Every refresh is a new version of the whole table, so keys
that no longer occur drop out, and a stop leaves the version before.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daycast.functions.calendar import Calendar
from daycast.operators import holt_winters as HW
from daycast.operators import series as S
from daycast.plans.prepare import HORIZON, PERIOD, prepared_packed, standard_calendar
from daycast.session import ensure_checkpoint_dir
from daycast.sources.declarations import current_lines
from daycast.sources.store import read_latest, write_version

#: Values that differ by less than this share are the same: sums may be taken in another order.
TOLERANCE = 1e-9
MODEL = ["status", "alpha", "beta", "gamma", "sse", "forecast"]
TABLE = {"key": "string", "change": "string", "daily": "array<double>", "status": "string", "alpha": "double", "beta": "double", "gamma": "double", "sse": "double", "forecast": "array<double>"}


def same_values(a: str, b: str) -> Column:
    """Whether two arrays of daily values are equal but for rounding; missing days must be the same."""

    def same(x: Column, y: Column) -> Column:
        close = F.abs(x - y) <= TOLERANCE * F.greatest(F.abs(x), F.abs(y))
        finite = lambda v: F.abs(v) < float("inf")
        return F.when(finite(x) & finite(y), close).otherwise(x.eqNullSafe(y))

    return (F.size(a) == F.size(b)) & F.forall(F.zip_with(a, b, same), lambda x: x)


def stored_models(spark: SparkSession, model_dir: str) -> DataFrame:
    """The latest model table, one row per key; empty before the first refresh."""
    try:
        return read_latest(spark, model_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in TABLE.items()))


def refresh_models(declarations: DataFrame, model_dir: str, calendar: Calendar | None = None) -> DataFrame:
    """Bring the model table in ``model_dir`` up to date and return it.

    ``change`` tells whether a key is ``new``, ``changed`` or the ``same`` as in the
    version before. Models are fitted multiplicative Holt-Winters; keys whose
    ``status`` is not ``ok`` have none.
    """
    spark = declarations.sparkSession
    ensure_checkpoint_dir(spark)
    cal = calendar or standard_calendar()
    lines = current_lines(declarations, ["acpt_date", "price", "key"], cal.contains(F.col("acpt_date")))
    packed = prepared_packed(S.bind_observations(lines, "acpt_date", "price", ["key"]), cal, ["key"], "multiplicative", PERIOD, with_seen=True)
    daily = F.zip_with("values", "seen", lambda value, seen: F.when(seen, value))
    before = stored_models(spark, model_dir).select(F.col("key").alias("_key"), F.col("daily").alias("_daily"), F.struct(*MODEL).alias("_model"))
    now = packed.select("key", "values", "status", daily.alias("daily")).join(before, F.col("key").eqNullSafe(F.col("_key")), "left")
    change = F.when(F.col("_model").isNull(), F.lit("new")).when(same_values("daily", "_daily"), F.lit("same")).otherwise(F.lit("changed"))
    now = now.withColumn("change", change).drop("_key", "_daily").checkpoint()
    kept = now.where("change = 'same'").select("key", "change", "daily", "_model.*")
    # The values travel with the models only as far as the fit needs them.
    stale = now.where("change != 'same'")
    fitted = HW.fit_models(stale, ["key"], "multiplicative", PERIOD, "fit", HORIZON).select(F.col("key").alias("_key"), *MODEL)
    anew = stale.select("key", "change", "daily").join(fitted, F.col("key").eqNullSafe(F.col("_key")))
    write_version(kept.unionByName(anew.drop("_key")).select(*[F.col(name).cast(kind) for name, kind in TABLE.items()]), model_dir)
    return stored_models(spark, model_dir)
