"""Moving-average and seasonal decomposition jobs on the prepared daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from daycast.operators import decompose as D
from daycast.operators import series as S
from daycast.plans.prepare import PERIOD, observations, prepared_long, standard_calendar
from daycast.plans.reference_sql_parts import PREPARED_CTES

KEYS = ["key"]
# Kernel of the forward weighted moving average job, applied as written.
WMA_WEIGHTS = (0.5, 0.3, 0.2)


def _prepared(spark, data_dir):
    cal = standard_calendar()
    return cal, prepared_long(observations(spark, data_dir, within=cal), cal, KEYS)


def _observed(long: DataFrame) -> DataFrame:
    """Rows of keys with at least one observation (no null filled value)."""
    w = Window.partitionBy(*KEYS)
    return long.withColumn("_obs", F.count("value").over(w)).where(F.col("_obs") > 0).drop("_obs")


def _ok(long: DataFrame, model_type: str, n: int) -> DataFrame:
    tagged = long.withColumn("_status", S.status_over_rows(long, KEYS, model_type, PERIOD, n))
    return tagged.where(F.col("_status") == "ok").drop("_status")


def weighted_moving_average(spark: SparkSession, data_dir: str, weights=WMA_WEIGHTS) -> DataFrame:
    """Forward weighted average ``Σ w_k y[t+k]`` where the whole window exists."""
    cal, long = _prepared(spark, data_dir)
    out = D.moving_average(_observed(long), KEYS, weights)
    out = out.where(F.col("t") <= F.lit(cal.n - len(weights)))
    return out.select("key", cal.slot_day(F.col("t")).alias("day"), "t", "wma")


def centered_moving_average(spark: SparkSession, data_dir: str, periods=(7, 12)) -> DataFrame:
    """Centred one-season average for each period, where the window is complete."""
    cal, long = _prepared(spark, data_dir)
    base = _observed(long)
    for p in periods:
        base = D.centered_average(base, KEYS, p, out_col=f"_cma{p}")
    per_period = F.array(*[F.struct(F.lit(p).alias("p"), F.col(f"_cma{p}").alias("cma")) for p in periods])
    rows = base.select("key", "t", F.explode(per_period).alias("_c"))
    half = F.floor(F.col("_c.p") / 2)
    inside = (F.col("t") >= half) & (F.col("t") <= F.lit(cal.n - 1) - half)
    return rows.where(inside).select(
        "key", F.col("_c.p").cast("int").alias("p"), "t", cal.slot_day(F.col("t")).alias("day"), F.col("_c.cma").alias("cma")
    )


def detrend(spark: SparkSession, data_dir: str, period: int = PERIOD) -> DataFrame:
    """Value minus and divided by its centred weekly average."""
    cal, long = _prepared(spark, data_dir)
    r = len(D.season_kernel(period)) // 2
    out = D.centered_average(_observed(long), KEYS, period)
    out = out.where((F.col("t") >= r) & (F.col("t") <= F.lit(cal.n - 1 - r)))
    return out.select(
        "key", "t", cal.slot_day(F.col("t")).alias("day"),
        D.detrended(F.col("filled"), F.col("cma"), "additive").alias("additive"),
        D.detrended(F.col("filled"), F.col("cma"), "multiplicative").alias("multiplicative"),
    )


def _initial(spark, data_dir, period):
    cal, long = _prepared(spark, data_dir)
    return D.initial_state_by_type(D.initial_state(long, KEYS, period, cal.n), KEYS)


def seasonal_indices(spark: SparkSession, data_dir: str, period: int = PERIOD) -> DataFrame:
    """Initial normalised seasonal index per key, model type and phase."""
    rows = _initial(spark, data_dir, period)
    return rows.select("key", "model_type", F.posexplode("season").alias("phase", "season"))


def trend_regression(spark: SparkSession, data_dir: str, period: int = PERIOD) -> DataFrame:
    """Initial level and trend per key (keys ok for the additive model)."""
    cal, long = _prepared(spark, data_dir)
    state = D.initial_state(long, KEYS, period, cal.n)
    return state.where(F.col("status_additive") == "ok").select("key", "level", "trend")


def hw_initial_state(spark: SparkSession, data_dir: str, period: int = PERIOD) -> DataFrame:
    """Starting level, trend and seasons per key and model type."""
    return _initial(spark, data_dir, period)


def classical_decomposition(spark: SparkSession, data_dir: str, period: int = PERIOD) -> DataFrame:
    """Whole-series trend, seasonal index and remainder per key."""
    cal, long = _prepared(spark, data_dir)
    out = D.classical(_observed(long), KEYS, period)
    return out.select(
        "key", "t", cal.slot_day(F.col("t")).alias("day"), F.col("filled").alias("value"),
        "trend", "season", "remainder",
    )



# Reference SQL of the decomposition jobs (DuckDB, views named after the tables).
WEIGHTED_MOVING_AVERAGE_SQL = "WITH " + PREPARED_CTES + """
SELECT key, day, t, wma FROM (
  SELECT key, day, t,
    0.5 * filled + 0.3 * lead(filled, 1) OVER w + 0.2 * lead(filled, 2) OVER w AS wma
  FROM observed_series WINDOW w AS (PARTITION BY key ORDER BY t)
) WHERE t <= 178
"""

_CMA7 = "avg(filled) OVER (PARTITION BY key ORDER BY t ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)"
_CMA12 = """(0.5 * lag(filled, 6) OVER w + lag(filled, 5) OVER w + lag(filled, 4) OVER w + lag(filled, 3) OVER w
   + lag(filled, 2) OVER w + lag(filled, 1) OVER w + filled + lead(filled, 1) OVER w + lead(filled, 2) OVER w
   + lead(filled, 3) OVER w + lead(filled, 4) OVER w + lead(filled, 5) OVER w + 0.5 * lead(filled, 6) OVER w) / 12"""

CENTERED_MOVING_AVERAGE_SQL = "WITH " + PREPARED_CTES + """,
both_ AS (
  SELECT key, t, day, """ + _CMA7 + """ AS cma7, """ + _CMA12 + """ AS cma12
  FROM observed_series WINDOW w AS (PARTITION BY key ORDER BY t)
)
SELECT key, 7 AS p, t, day, cma7 AS cma FROM both_ WHERE t BETWEEN 3 AND 177
UNION ALL
SELECT key, 12 AS p, t, day, cma12 AS cma FROM both_ WHERE t BETWEEN 6 AND 174
"""

DETREND_SQL = "WITH " + PREPARED_CTES + """,
m AS (SELECT key, t, day, filled, """ + _CMA7 + """ AS cma FROM observed_series)
SELECT key, t, day, filled - cma AS additive, CASE WHEN cma <> 0 THEN filled / cma END AS multiplicative
FROM m WHERE t BETWEEN 3 AND 177
"""

_FIRST_SEASONS = PREPARED_CTES + """,
first_ AS (
  SELECT key, t, filled,
    CASE WHEN t BETWEEN 3 AND 10 THEN avg(filled) OVER (PARTITION BY key ORDER BY t ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS m
  FROM prepared WHERE t < 14
)"""

TREND_REGRESSION_SQL = "WITH " + _FIRST_SEASONS + """
SELECT f.key, regr_intercept(m, t - 2) AS level, regr_slope(m, t - 2) AS trend
FROM first_ f JOIN status s ON s.key IS NOT DISTINCT FROM f.key
WHERE s.additive = 'ok' AND m IS NOT NULL GROUP BY f.key
"""

SEASONAL_INDICES_SQL = "WITH " + _FIRST_SEASONS + """,
fig AS (
  SELECT key, t % 7 AS phase, avg(filled - m) AS fa, avg(CASE WHEN m <> 0 THEN filled / m END) AS fm
  FROM first_ WHERE m IS NOT NULL GROUP BY key, t % 7
),
norm AS (
  SELECT key, phase, fa - avg(fa) OVER (PARTITION BY key) AS sa, fm / avg(fm) OVER (PARTITION BY key) AS sm FROM fig
)
SELECT n.key, 'additive' AS model_type, CAST(phase AS INTEGER) AS phase, sa AS season
FROM norm n JOIN status s ON s.key IS NOT DISTINCT FROM n.key WHERE s.additive = 'ok'
UNION ALL
SELECT n.key, 'multiplicative' AS model_type, CAST(phase AS INTEGER) AS phase, sm AS season
FROM norm n JOIN status s ON s.key IS NOT DISTINCT FROM n.key WHERE s.multiplicative = 'ok'
"""

CLASSICAL_DECOMPOSITION_SQL = "WITH " + PREPARED_CTES + """,
tr AS (
  SELECT key, t, day, filled,
    CASE WHEN t BETWEEN 3 AND 177 THEN """ + _CMA7 + """ END AS trend
  FROM observed_series
),
fig AS (SELECT key, t % 7 AS phase, avg(filled - trend) AS f FROM tr GROUP BY key, t % 7),
norm AS (SELECT key, phase, f - avg(f) OVER (PARTITION BY key) AS season FROM fig)
SELECT tr.key, tr.t, tr.day, tr.filled AS value, tr.trend, n.season, tr.filled - tr.trend - n.season AS remainder
FROM tr JOIN norm n ON n.key IS NOT DISTINCT FROM tr.key AND n.phase = tr.t % 7
"""
