"""How much forecast error comes from declarations that arrived or changed too late.

A row of a declaration line counts from the moment it is loaded until a higher
revision is. With these two moments on every row, one pass over the table gives
the daily values as they were known at each of many past days, beside those known
now.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from daycast.functions.calendar import Calendar
from daycast.functions.prices import parse_price
from daycast.operators import fill as fill_ops
from daycast.operators import holt_winters as HW
from daycast.operators import series as S
from daycast.operators.evaluation import null_safe_join
from daycast.plans.prepare import HORIZON, PERIOD
from daycast.session import ensure_checkpoint_dir, model_partitions
from daycast.sources.declarations import LINE_KEY
from daycast.sources.tables import read_table

TRAINING_DAYS = 181
#: The last days of 18 months.
ORIGINS = tuple(dt.date(2017 + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in range(6, 24))


def dated_revisions(declarations: DataFrame) -> DataFrame:
    """Every revision of each line once, with the time ``until`` which it was the highest loaded; null if it still is."""
    rows = declarations.select(*LINE_KEY, "revision", "loaded_at", "acpt_date", "key", parse_price(F.col("dclr_usd_prc")).alias("price"))
    # Rows with the same revision are copies; most collapse before the shuffle.
    once = rows.groupBy(*LINE_KEY, "revision").agg(F.max(F.struct("loaded_at", "acpt_date", "key", "price")).alias("r")).select(*LINE_KEY, "revision", "r.*")
    higher = Window.partitionBy(*LINE_KEY).orderBy(F.desc("revision")).rowsBetween(Window.unboundedPreceding, -1)
    return once.withColumn("until", F.min("loaded_at").over(higher))


def values_by_origin(revisions: DataFrame, origins: Sequence[dt.date], training_days: int = TRAINING_DAYS, horizon: int = HORIZON) -> DataFrame:
    """``(origin, key, t, known, final)``: daily sums around each origin.

    Day ``t`` is counted from the first training day; the ``horizon`` days after
    the origin follow. ``known`` is the sum of the lines as they stood at the end of
    the origin day, ``final`` that of the current ones.
    """
    first, last = min(origins) - dt.timedelta(days=training_days - 1), max(origins) + dt.timedelta(days=horizon)
    day = F.to_date("acpt_date")
    near = F.array(*[F.lit(o) for o in origins])
    t = F.date_diff(day, "origin") + training_days - 1
    rows = revisions.where(day.between(F.lit(first), F.lit(last)))
    rows = rows.withColumn("day", day).withColumn("origin", F.explode(F.filter(near, lambda o: F.date_diff(F.col("day"), o).between(1 - training_days, horizon))))
    end = F.date_add("origin", 1).cast("timestamp_ntz")
    loaded, until = F.col("loaded_at").cast("timestamp_ntz"), F.col("until").cast("timestamp_ntz")
    known = (loaded < end) & (until.isNull() | (until >= end))
    return rows.groupBy("origin", "key", t.cast("int").alias("t")).agg(
        F.sum(F.when(known, F.col("price"))).alias("known"), F.sum(F.when(F.col("until").isNull(), F.col("price"))).alias("final")
    )


def late_data_errors(declarations: DataFrame, origins: Sequence[dt.date] = ORIGINS, training_days: int = TRAINING_DAYS, horizon: int = HORIZON) -> DataFrame:
    """Errors of grid-searched multiplicative forecasts from the values known then and from the final ones.

    One row per origin and key that both versions can forecast and that has a
    value on one of the ``horizon`` days after it.
    """
    spark = declarations.sparkSession
    ensure_checkpoint_dir(spark)
    days = values_by_origin(dated_revisions(declarations), origins, training_days, horizon).checkpoint()
    versions = F.explode(F.array(*[F.struct(F.lit(v).alias("version"), F.col(v).alias("value")) for v in ("known", "final")]))
    training = days.where(F.col("t") < training_days).select("origin", "key", "t", versions.alias("v")).select("origin", "key", "t", "v.*")
    keys = ["origin", "version", "key"]
    # All origins share one calendar of numbered days.
    calendar = Calendar.daily(origins[0] - dt.timedelta(days=training_days - 1), origins[0])
    long = fill_ops.fill(S.densify(training, calendar, keys, model_partitions(spark)), keys, "linear", hold_edges=True)
    packed = S.pack(long, keys).withColumn("status", S.status_column("multiplicative", PERIOD))
    forecasts = HW.forecasts(HW.fit_models(packed, keys, "multiplicative", PERIOD, "grid", horizon, partitions=False), keys)
    actual = days.where((F.col("t") >= training_days) & F.col("final").isNotNull()).select("origin", "key", (F.col("t") - training_days + 1).alias("step"), F.col("final").alias("actual"))
    compared = null_safe_join(forecasts, actual, ["origin", "key", "step"])
    error = F.abs(F.col("forecast") - F.col("actual"))
    of = lambda version: F.when(F.col("version") == version, error)
    errors = compared.groupBy("origin", "key").agg(
        F.count(of("known")).cast("int").alias("days"), F.count(of("final")).alias("_final"),
        F.avg(of("known")).alias("mae_known"), F.avg(of("final")).alias("mae_final"),
    )
    sums = days.where(F.col("t") < training_days).groupBy("origin", "key").agg(F.sum("known").alias("value_known"), F.sum("final").alias("value_final"))
    both = null_safe_join(errors.where("days > 0 and _final > 0"), sums, ["origin", "key"])
    return both.select("origin", "key", "days", "value_known", "value_final", "mae_known", "mae_final")


def late_data_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast errors at 18 month ends, from the declarations known then and from all that came in."""
    return late_data_errors(read_table(spark, data_dir, "declarations"))
