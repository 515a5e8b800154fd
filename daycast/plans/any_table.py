"""Forecast the series of any table in one call.

:func:`forecast_series` takes a table, the names of its time, value and key
columns and the bounds of the training window. It returns the dated forecasts
and the fitted model of every key, both from one fit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from daycast.functions.calendar import Calendar, ntz
from daycast.operators import arima as AR
from daycast.operators import holt_winters as HW
from daycast.plans.landed import check_model_name
from daycast.plans.prepare import HORIZON, PERIOD, TRAIN_FIRST_DAY, TRAIN_LAST_DAY, prepared_packed
from daycast.session import ensure_checkpoint_dir, new_job_dir
from daycast.sources.declarations import current_lines
from daycast.sources.screening import screened, typical_prices
from daycast.sources.tables import read_table

HW_PARAMETERS = ["alpha", "beta", "gamma", "sse"]
ARIMA_PARAMETERS = ["p", "d", "q"]


class SeriesForecast(NamedTuple):
    """Two tables from one fit."""

    forecasts: DataFrame  # (keys..., step, day, forecast, parameters...), keys with status ok
    models: DataFrame  # (keys..., status, parameters..., forecast array), every key


def local_time(time: Column, kind: T.DataType, zone: str | None) -> Column:
    """The wall-clock time of a column in ``zone``, whatever the session's zone.

    Instants are shown in UTC without a zone. Times that carry no zone of their
    own stay as they are without a zone, and count as UTC with one.
    """
    if isinstance(kind, T.TimestampType):
        seconds = (F.unix_micros(time).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
        time = ntz("1970-01-01") + F.make_dt_interval(secs=seconds)
    return time if zone is None else F.convert_timezone(F.lit("UTC"), F.lit(zone), time.cast("timestamp_ntz"))


def local_day(bound: dt.datetime | dt.date | str, zone: str | None) -> dt.datetime | dt.date | str:
    """A window bound; one with a zone of its own becomes the date in ``zone`` (default UTC)."""
    if isinstance(bound, dt.datetime) and bound.tzinfo:
        return bound.astimezone(ZoneInfo(zone or "UTC")).date()
    return bound


def forecast_series(
    table: DataFrame,
    time_col: str,
    value_col: str,
    key_cols: Sequence[str],
    first_day: dt.datetime | dt.date | str,
    last_day: dt.datetime | dt.date | str,
    *,
    model: str = "holtwinters",
    model_type: str = "multiplicative",
    period: int = PERIOD,
    horizon: int = HORIZON,
    reducer: str = "sum",
    fill: str = "linear",
    zone: str | None = None,
) -> SeriesForecast:
    """Fit a model to the daily series of every key and forecast ``horizon`` days.

    Rows without a time or outside the window (both days included) are ignored;
    null and NaN values count as missing. A null key is a key. Wrong arguments
    raise an error before any job starts. Every key is fitted once: the model
    table is kept in the checkpoint folder, and both results read it.
    """
    check_model_name(model)
    if not key_cols:
        raise ValueError("at least one key column is needed")
    calendar = Calendar.daily(local_day(first_day, zone), local_day(last_day, zone))
    # Own names, so that no column of the table clashes with those of a step.
    # Whole numbers travel as text: with a null among them pandas would round them.
    names = [f"_key{i}" for i in range(len(key_cols))]
    kinds = [table.schema[c].dataType for c in key_cols]
    keys = [F.col(c).cast("string") if isinstance(k, T.IntegralType) else F.col(c) for c, k in zip(key_cols, kinds, strict=True)]
    value = F.nanvl(F.col(value_col).cast("double"), F.lit(None).cast("double"))
    time = local_time(F.col(time_col), table.schema[time_col].dataType, zone)
    rows = table.select(*[k.alias(n) for k, n in zip(keys, names, strict=True)], time.alias("ts"), value.alias("value"))

    arima = model == "arima"
    packed = prepared_packed(rows, calendar, names, "additive" if arima else model_type, period, reducer, fill)
    if arima:
        fitted = AR.auto_models(packed, names, horizon, partitions=False)
    else:
        fitted = HW.fit_models(packed, names, model_type, period, "fit", horizon, partitions=False)
    clash = {*fitted.columns, "step", "day"} & set(key_cols)
    if clash:
        raise ValueError(f"rename the key columns {sorted(clash)}; the results have columns of these names")
    ensure_checkpoint_dir(table.sparkSession)
    own = [F.col(n).cast(k).alias(c) for n, k, c in zip(names, kinds, key_cols, strict=True)]
    models = fitted.select(*own, *[c for c in fitted.columns if c not in names]).checkpoint()
    extra = ARIMA_PARAMETERS if arima else HW_PARAMETERS
    return SeriesForecast(HW.forecasts(models, key_cols, calendar.future_day, extra), models)


def any_table_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shipped value per supplier in the first half of 2001: status, model and 31 forecasts."""
    items = read_table(spark, data_dir, "lineitem")
    models = forecast_series(items, "l_shipdate", "l_extendedprice", ["l_suppkey"], "2001-01-01", "2001-06-30").models
    return models.select("l_suppkey", "status", *HW_PARAMETERS, F.col("forecast").alias("forecasts"))


ZONES = ("Asia/Seoul", "America/New_York")
#: Midnight in Seoul on the first and the last day of the window.
ZONED_BOUNDS = tuple(dt.datetime.fromtimestamp(s, dt.timezone.utc) for s in (1_514_732_400, 1_527_087_600))


def zoned_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts per key by the local days of two time zones, from times and bounds given as instants."""
    declarations = read_table(spark, data_dir, "declarations")
    # No zone is a day away from UTC; this wider range reaches the file scan.
    first, last = (b.replace(tzinfo=None) for b in ZONED_BOUNDS)
    near = F.col("acpt_date").between(ntz(first - dt.timedelta(days=2)), ntz(last + dt.timedelta(days=2)))
    lines = current_lines(declarations, ["acpt_date", "price", "key"], near)
    parts = [
        forecast_series(lines, "acpt_date", "price", ["key"], *ZONED_BOUNDS, zone=zone).forecasts.select(F.lit(zone).alias("zone"), "*")
        for zone in ZONES
    ]
    return parts[0].unionByName(parts[1])


def screened_forecast(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Forecasts per key without the lines whose price is out of all proportion for their key.

    The lines set aside are written to ``quarantine_dir`` with their price and
    their key's typical price; ``set_aside`` counts them per key.
    """
    ensure_checkpoint_dir(spark)
    quarantine_dir = quarantine_dir or f"{new_job_dir(spark, 'screened')}/quarantine"
    declarations, columns = read_table(spark, data_dir, "declarations"), ["acpt_date", "price", "key"]
    lines = current_lines(declarations, columns)
    typical = typical_prices(lines).checkpoint()
    screened(lines, typical).where("set_aside").drop("set_aside").write.parquet(quarantine_dir)
    counts = spark.read.parquet(quarantine_dir).groupBy(F.col("key").alias("of")).agg(F.count("*").alias("set_aside"))

    window = Calendar.daily(TRAIN_FIRST_DAY, TRAIN_LAST_DAY)
    inside = current_lines(declarations, columns, window.contains(F.col("acpt_date")))
    kept = screened(inside, typical).where("not set_aside")
    forecasts = forecast_series(kept, "acpt_date", "price", ["key"], TRAIN_FIRST_DAY, TRAIN_LAST_DAY).forecasts
    joined = forecasts.join(counts, F.col("key").eqNullSafe(F.col("of")), "left")
    return joined.select(*forecasts.columns, F.coalesce("set_aside", F.lit(0)).cast("long").alias("set_aside"))
