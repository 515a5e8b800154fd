"""Daily (and hourly) series jobs over the declarations of a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; window
and settings default to the standard training window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from daycast.functions.calendar import Calendar
from daycast.operators import fill as fill_ops
from daycast.operators import series as S
from daycast.plans.prepare import HORIZON, PERIOD, TRAIN_FIRST_DAY, TRAIN_LAST_DAY, aligned, observations
from daycast.sources.declarations import CURRENT_LINES_SQL
from daycast.plans.reference_sql_parts import NEIGHBOURS_CTES, PREPARED_CTES, ALIGNED_CTES, LINEAR_FILL

KEYS = ["key"]
# The span the declarations cover; rows dated outside it are typing errors.
SPAN_FIRST_DAY = "2017-01-01"
SPAN_LAST_DAY = "2018-12-31"


def _daily(spark, data_dir, first_day=TRAIN_FIRST_DAY, last_day=TRAIN_LAST_DAY):
    cal = Calendar.daily(first_day, last_day)
    return cal, aligned(observations(spark, data_dir, within=cal), cal, KEYS)


def uniform_index(spark: SparkSession, data_dir: str, first_day=SPAN_FIRST_DAY, last_day=SPAN_LAST_DAY) -> DataFrame:
    """The daily index covering every acceptance day the current lines use.

    Bounds are the first and last acceptance day inside the declared span;
    one row per day, ``t`` counting from 0.
    """
    span = Calendar.daily(first_day, last_day)
    obs = observations(spark, data_dir).where(span.contains(F.col("ts")))
    bounds = obs.agg(F.min(F.to_date("ts")).alias("_first"), F.max(F.to_date("ts")).alias("_last"))
    days = bounds.where(F.col("_first").isNotNull()).select(
        F.posexplode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY"))).alias("t", "day")
    )
    return days.select(F.col("t").cast("int").alias("t"), "day")


def forecast_calendar(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Per key of the training window, dated labels of its history and forecast slots."""
    cal, long = _daily(spark, data_dir)
    return S.forecast_calendar(long.select("key").distinct(), KEYS, cal, horizon)


def align_observations(spark: SparkSession, data_dir: str, first_day=TRAIN_FIRST_DAY, last_day=TRAIN_LAST_DAY) -> DataFrame:
    """Each key's daily sum of declared prices on every window day (null when none)."""
    cal, long = _daily(spark, data_dir, first_day, last_day)
    return long.select("key", cal.slot_day(F.col("t")).alias("day"), "t", "value")


def hourly_series(
    spark: SparkSession, data_dir: str, first_hour="2018-03-01 00:00:00", last_hour="2018-03-31 23:00:00"
) -> DataFrame:
    """Each key's hourly sum of declared prices over a month of hours."""
    cal = Calendar.from_bounds(first_hour, last_hour, "HOUR", 1)
    long = aligned(observations(spark, data_dir, within=cal), cal, KEYS)
    return long.select("key", cal.slot_time(F.col("t")).alias("slot"), "t", "value")


def pack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's whole daily window as one array, missing days as nulls."""
    cal, long = _daily(spark, data_dir)
    packed = S.pack(long, KEYS, value_col="value")
    return packed.select("key", F.lit(cal.first_day).alias("first_day"), "values", "observed")


def _filled(spark, data_dir, method, hold_edges):
    cal, long = _daily(spark, data_dir)
    out = fill_ops.fill(long, KEYS, method, hold_edges=hold_edges)
    return out.select("key", cal.slot_day(F.col("t")).alias("day"), "t", "value", "filled")


def fill_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line interpolation of missing days; edges stay null."""
    return _filled(spark, data_dir, "linear", False)


def fill_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing days take the closest observed day (earlier on a tie)."""
    return _filled(spark, data_dir, "nearest", False)


def fill_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing days take the next observed value."""
    return _filled(spark, data_dir, "next", False)


def fill_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing days take the last observed value."""
    return _filled(spark, data_dir, "previous", False)


def fill_held_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input: linear inside, first/last observed value held over the edges."""
    return _filled(spark, data_dir, "linear", True)


def gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing days per key: count, leading, trailing and longest inner run."""
    cal, long = _daily(spark, data_dir)
    return S.gap_profile(long, KEYS, cal.n)


def series_status(spark: SparkSession, data_dir: str, period: int = PERIOD) -> DataFrame:
    """Per key and model type, whether Holt-Winters can run, and why not."""
    cal, long = _daily(spark, data_dir)
    filled = fill_ops.fill(long, KEYS, "linear", hold_edges=True)
    packed = S.pack(filled, KEYS)
    return S.series_status(packed, KEYS, period)


# Reference SQL for the daily jobs, over a view named ``declarations``.


ALIGN_OBSERVATIONS_SQL = (
    "WITH cur AS (" + CURRENT_LINES_SQL + """),
inside AS (
  SELECT key, CAST(acpt_date AS DATE) AS day, price FROM cur
  WHERE acpt_date >= TIMESTAMP '2018-01-01 00:00:00' AND acpt_date < TIMESTAMP '2018-07-01 00:00:00'
),
keys AS (SELECT DISTINCT key FROM inside),
days AS (SELECT CAST(range AS INTEGER) AS t, CAST(DATE '2018-01-01' + CAST(range AS INTEGER) AS DATE) AS day FROM range(181)),
sums AS (SELECT key, day, sum(price) AS value FROM inside GROUP BY key, day)
SELECT k.key, d.day, d.t, s.value
FROM keys k CROSS JOIN days d
LEFT JOIN sums s ON s.key IS NOT DISTINCT FROM k.key AND s.day = d.day
"""
)



# Reference SQL of the daily jobs (DuckDB, views named after the tables).
HOURLY_SERIES_SQL = (
    "WITH " + CURRENT_LINES_SQL.join(["cur AS (", ")"]) + """,
inside AS (
  SELECT key, date_trunc('hour', acpt_date) AS slot, price FROM cur
  WHERE acpt_date >= TIMESTAMP '2018-03-01 00:00:00' AND acpt_date < TIMESTAMP '2018-04-01 00:00:00'
),
keys AS (SELECT DISTINCT key FROM inside),
slots AS (SELECT CAST(range AS INTEGER) AS t, TIMESTAMP '2018-03-01 00:00:00' + range * INTERVAL 1 HOUR AS slot FROM range(744)),
sums AS (SELECT key, slot, sum(price) AS value FROM inside GROUP BY key, slot)
SELECT k.key, s.slot, s.t, x.value
FROM keys k CROSS JOIN slots s
LEFT JOIN sums x ON x.key IS NOT DISTINCT FROM k.key AND x.slot = s.slot
"""
)

PACK_SERIES_SQL = "WITH " + ALIGNED_CTES + """
SELECT key, DATE '2018-01-01' AS first_day, list(value ORDER BY t) AS values, CAST(count(value) AS INTEGER) AS observed
FROM aligned GROUP BY key
"""

FILL_LINEAR_SQL = "WITH " + NEIGHBOURS_CTES + """
SELECT key, day, t, value, CASE WHEN value IS NOT NULL THEN value ELSE """ + LINEAR_FILL + """ END AS filled FROM nb
"""

FILL_NEAREST_SQL = "WITH " + NEIGHBOURS_CTES + """
SELECT key, day, t, value,
  CASE WHEN value IS NOT NULL THEN value WHEN t0 IS NULL THEN v1 WHEN t1 IS NULL THEN v0
       WHEN t - t0 <= t1 - t THEN v0 ELSE v1 END AS filled
FROM nb
"""

FILL_NEXT_SQL = "WITH " + NEIGHBOURS_CTES + """
SELECT key, day, t, value, coalesce(value, v1) AS filled FROM nb
"""

FILL_PREVIOUS_SQL = "WITH " + NEIGHBOURS_CTES + """
SELECT key, day, t, value, coalesce(value, v0) AS filled FROM nb
"""

FILL_HELD_EDGES_SQL = "WITH " + PREPARED_CTES + """
SELECT key, day, t, value, filled FROM prepared
"""

GAP_PROFILE_SQL = "WITH " + ALIGNED_CTES + """,
obs AS (SELECT key, t, t - lag(t) OVER (PARTITION BY key ORDER BY t) - 1 AS gap FROM aligned WHERE value IS NOT NULL),
per_key AS (SELECT key, count(*) AS observed, min(t) AS first_t, max(t) AS last_t, max(gap) AS inner_gap FROM obs GROUP BY key)
SELECT k.key,
  CAST(coalesce(p.observed, 0) AS INTEGER) AS observed,
  CAST(181 - coalesce(p.observed, 0) AS INTEGER) AS missing,
  CAST(coalesce(p.first_t, 181) AS INTEGER) AS leading,
  CAST(coalesce(180 - p.last_t, 181) AS INTEGER) AS trailing,
  CAST(coalesce(p.inner_gap, 0) AS INTEGER) AS longest_inner
FROM keys k LEFT JOIN per_key p ON p.key IS NOT DISTINCT FROM k.key
"""

SERIES_STATUS_SQL = "WITH " + PREPARED_CTES + """
SELECT key, 'additive' AS model_type, additive AS status, observed FROM status
UNION ALL
SELECT key, 'multiplicative' AS model_type, multiplicative AS status, observed FROM status
"""
