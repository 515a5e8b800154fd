"""Holt-Winters jobs on the prepared daily series of declared value.

The standard batch setting: training window
2018-01-01..2018-06-30, linear fill with held edges, period 7, horizon 31,
multiplicative model. Fixed-parameter jobs use (0.3, 0.1, 0.1), the search's
starting point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from daycast.functions.calendar import Calendar
from daycast.operators import holt_winters as HW
from daycast.plans.prepare import (
    HORIZON,
    PERIOD,
    observations,
    prepared_packed,
    standard_calendar,
)
from daycast.operators import series as S
from daycast.plans.reference_sql_parts import holt_winters_ctes
from daycast.session import new_job_dir
from daycast.sources.store import read_latest, write_version

KEYS = ["key"]
FIXED = (0.3, 0.1, 0.1)


def models(
    spark: SparkSession,
    data_dir: str,
    model_type: str = "multiplicative",
    params="fit",
    horizon: int = HORIZON,
    period: int = PERIOD,
    calendar: Calendar | None = None,
    key_cols: Sequence[str] = ("key",),
    key_label: str | None = None,
    components: bool = False,
) -> DataFrame:
    """The model table for the declarations of ``data_dir``."""
    cal = calendar or standard_calendar()
    keys = list(key_cols) if key_label is None else ["key"]
    obs = observations(spark, data_dir, key_cols, key_label, within=cal)
    packed = prepared_packed(obs, cal, keys, model_type, period)
    return HW.fit_models(packed, keys, model_type, period, params, horizon, components, partitions=False)


def predict_output(model_table: DataFrame, keys: Sequence[str], cal: Calendar) -> DataFrame:
    """Forecast rows with the parameters and SSE of their key's model."""
    return HW.forecasts(model_table, keys, cal.future_day, extra=["alpha", "beta", "gamma", "sse"])


def holt_winters_predict(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fitted multiplicative Holt-Winters per key: 31 dated forecasts with the fit error.

    The model table is stored in ``model_dir`` (read it with ``read_latest``):
    one row per key with its status and, where that is ``ok``, parameters, error,
    final state and forecasts. The returned rows are read from it, so each key is
    fitted once for both.
    """
    cal = standard_calendar()
    model_dir = model_dir or new_job_dir(spark, "holt-winters-models")
    write_version(models(spark, data_dir, "multiplicative", "fit", calendar=cal), model_dir)
    return predict_output(read_latest(spark, model_dir), KEYS, cal)


def additive_holt_winters_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted additive Holt-Winters per key: 31 dated forecasts with the fit error.

    The additive model needs no positive values, so keys with zero or
    negative days are forecast too.
    """
    cal = standard_calendar()
    table = models(spark, data_dir, "additive", "fit", calendar=cal)
    return predict_output(table, KEYS, cal)


def hw_components(spark: SparkSession, data_dir: str, params=FIXED) -> DataFrame:
    """Fitted value, level, trend and season per key and day at given parameters."""
    cal = standard_calendar()
    table = models(spark, data_dir, "multiplicative", params, calendar=cal, components=True)
    out = HW.components(table, KEYS, PERIOD)
    return out.select("key", "t", cal.slot_day(F.col("t")).alias("day"), "fitted", "level", "trend", "season")


def hw_fitted(spark: SparkSession, data_dir: str, params=FIXED) -> DataFrame:
    """One-step-ahead in-sample predictions next to the filled value."""
    cal = standard_calendar()
    table = models(spark, data_dir, "multiplicative", params, calendar=cal, components=True)
    comp = HW.components(table, KEYS, PERIOD).where(F.col("t") >= F.lit(PERIOD))
    return comp.select("key", "t", cal.slot_day(F.col("t")).alias("day"), "value", "fitted")


def hw_sse(spark: SparkSession, data_dir: str, params=FIXED) -> DataFrame:
    """Sum of squared one-step errors per key and model type at given parameters.

    Both model types start from one prepared series, so the preparation
    stages are shared.
    """
    cal = standard_calendar()
    packed = prepared_packed(observations(spark, data_dir, within=cal), cal, KEYS, "additive", PERIOD)
    parts = []
    for m in ("additive", "multiplicative"):
        typed = packed.withColumn("status", S.status_column(m, PERIOD))
        table = HW.fit_models(typed, KEYS, m, PERIOD, params, 1, partitions=False)
        parts.append(table.where(F.col("status") == "ok").select("key", F.lit(m).alias("model_type"), "sse"))
    return parts[0].unionByName(parts[1])


def hw_forecast(spark: SparkSession, data_dir: str, params=FIXED) -> DataFrame:
    """31 forecasts per key at given parameters, dated after the window."""
    cal = standard_calendar()
    table = models(spark, data_dir, "multiplicative", params, calendar=cal)
    return HW.forecasts(table, KEYS, cal.future_day)


def flatten_forecast(spark: SparkSession, data_dir: str, params=FIXED) -> DataFrame:
    """Each key's forecast array as one row per step."""
    table = models(spark, data_dir, "multiplicative", params)
    return HW.forecasts(table, KEYS)


def hw_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best parameters per key on the 0.1..0.9 grid (ties to the smallest)."""
    table = models(spark, data_dir, "multiplicative", "grid", horizon=1)
    return table.where(F.col("status") == "ok").select("key", "alpha", "beta", "gamma", "sse")


def hw_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters per key in the unit cube found by the bounded search."""
    table = models(spark, data_dir, "multiplicative", "fit", horizon=1)
    return table.where(F.col("status") == "ok").select("key", "alpha", "beta", "gamma", "sse")


def hw_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components per key and day at the key's own fitted parameters."""
    cal = standard_calendar()
    table = models(spark, data_dir, "multiplicative", "fit", calendar=cal, components=True)
    out = HW.components(table, KEYS, PERIOD, extra=["alpha", "beta", "gamma"])
    return out.select(
        "key", "t", cal.slot_day(F.col("t")).alias("day"), "alpha", "beta", "gamma",
        "fitted", "level", "trend", "season",
    )


def multi_column_key_forecast(spark: SparkSession, data_dir: str, params=FIXED) -> DataFrame:
    """Forecasts keyed by the (commodity code, origin) pair instead of the key text."""
    cal = standard_calendar()
    keys = ["hs_code", "origin"]
    table = models(spark, data_dir, "multiplicative", params, calendar=cal, key_cols=keys)
    return HW.forecasts(table, keys, cal.future_day)


# Training window of the single-series job, as instants at UTC+9 midnight
# written in UTC; both are floored to their day.
SINGLE_SERIES_START = "2017-12-31 15:00:00"
SINGLE_SERIES_END = "2018-05-23 15:00:00"
ALL_LINES = "all_lines"


def single_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current lines as one series, fitted multiplicative, 31 days past the window."""
    cal = Calendar.daily(SINGLE_SERIES_START, SINGLE_SERIES_END)
    table = models(spark, data_dir, "multiplicative", "fit", calendar=cal, key_label=ALL_LINES)
    return predict_output(table, KEYS, cal)


def hierarchy_coherence(spark: SparkSession, data_dir: str, params=FIXED) -> DataFrame:
    """Forecast of the total next to the sum of the per-key forecasts, per step.

    Both series come from the same current lines: the total relabels every
    line with one key. Steps that only one of them can forecast are left out.
    """
    cal = standard_calendar()
    obs = observations(spark, data_dir, within=cal)
    whole = S.constant_key(obs, ALL_LINES)
    total_packed = prepared_packed(whole, cal, KEYS, "additive", PERIOD)
    key_packed = prepared_packed(obs, cal, KEYS, "additive", PERIOD)
    total = HW.forecasts(
        HW.fit_models(total_packed, KEYS, "additive", PERIOD, params, HORIZON, partitions=False), KEYS
    ).select("step", F.col("forecast").alias("total"))
    per_key = HW.forecasts(HW.fit_models(key_packed, KEYS, "additive", PERIOD, params, HORIZON, partitions=False), KEYS)
    summed = per_key.groupBy("step").agg(F.sum("forecast").alias("sum_of_keys"))
    out = total.join(summed, "step")
    return out.select(
        "step", cal.future_day(F.col("step")).alias("day"), "total", "sum_of_keys",
        (F.col("total") - F.col("sum_of_keys")).alias("gap"),
    )


# Reference SQL of the fixed-parameter Holt-Winters jobs (DuckDB, recursive).
HW_COMPONENTS_SQL = "WITH RECURSIVE " + holt_winters_ctes("multiplicative") + """
SELECT r.key, r.t, CAST(DATE '2018-01-01' + r.t AS DATE) AS day, r.fitted, r.L AS level, r.B AS trend, r.seas AS season
FROM rec r WHERE r.t >= 7
UNION ALL
SELECT i.key, CAST(u.j - 1 AS INTEGER) AS t, CAST(DATE '2018-01-01' + CAST(u.j - 1 AS INTEGER) AS DATE) AS day,
       NULL AS fitted, NULL AS level, NULL AS trend, i.ring[u.j] AS season
FROM init i, (SELECT range AS j FROM range(1, 8)) u
"""

HW_FITTED_SQL = "WITH RECURSIVE " + holt_winters_ctes("multiplicative") + """
SELECT r.key, r.t, CAST(DATE '2018-01-01' + r.t AS DATE) AS day, p.filled AS value, r.fitted
FROM rec r JOIN prepared p ON p.key IS NOT DISTINCT FROM r.key AND p.t = r.t WHERE r.t >= 7
"""

HW_SSE_SQL = (
    "SELECT * FROM (WITH RECURSIVE " + holt_winters_ctes("additive")
    + " SELECT key, 'additive' AS model_type, sse FROM rec WHERE t = 180)"
    + " UNION ALL SELECT * FROM (WITH RECURSIVE " + holt_winters_ctes("multiplicative")
    + " SELECT key, 'multiplicative' AS model_type, sse FROM rec WHERE t = 180)"
)

HW_FORECAST_SQL = "WITH RECURSIVE " + holt_winters_ctes("multiplicative") + """
SELECT r.key, CAST(h.range AS INTEGER) AS step, CAST(DATE '2018-06-30' + CAST(h.range AS INTEGER) AS DATE) AS day,
       (r.L + h.range * r.B) * r.ring[((h.range - 1) % 7) + 1] AS forecast
FROM rec r, range(1, 32) h WHERE r.t = 180
"""

FLATTEN_FORECAST_SQL = "WITH RECURSIVE " + holt_winters_ctes("multiplicative") + """
SELECT r.key, CAST(h.range AS INTEGER) AS step, (r.L + h.range * r.B) * r.ring[((h.range - 1) % 7) + 1] AS forecast
FROM rec r, range(1, 32) h WHERE r.t = 180
"""
