"""Forecast requests: validation, execution, run-keyed tables and resumption.

Requests are a small control table. They are validated together before any
job starts; each valid request then runs as its own Spark job whose output
is written and committed by itself, so one failing run or key leaves the
others intact.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from daycast.functions.calendar import Calendar
from daycast.functions.requests import refusal_reason
from daycast.operators import arima as AR
from daycast.operators import holt_winters as HW
from daycast.operators import series as S
from daycast.plans.prepare import HORIZON, PERIOD, observations, prepared_packed, standard_calendar
from daycast.session import ensure_checkpoint_dir, new_job_dir
from daycast.sources.declarations import current_lines
from daycast.sources.store import committed_parts, read_latest, write_version
from daycast.sources.tables import read_table

log = logging.getLogger(__name__)

KEYS = ["key"]
RUN_FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("day", T.DateType()),
        T.StructField("forecast", T.DoubleType()),
    ]
)


def run_settings_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with ``valid`` and the first reason it is refused."""
    runs = read_table(spark, data_dir, "forecast_runs")
    return runs.select("run_id", refusal_reason().isNull().alias("valid"), refusal_reason().alias("reason"))


def valid_requests(spark: SparkSession, data_dir: str) -> list[dict]:
    """The valid requests as dicts; the request table is a small control table."""
    runs = read_table(spark, data_dir, "forecast_runs").where(refusal_reason().isNull())
    return [r.asDict() for r in runs.orderBy("run_id").collect()]


def current_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines ``(key, ts, value)``, checkpointed once for many runs."""
    ensure_checkpoint_dir(spark)
    cur = current_lines(read_table(spark, data_dir, "declarations"))
    obs = S.bind_observations(cur, "acpt_date", "price", KEYS)
    return obs.checkpoint(eager=True)


def run_forecasts(obs: DataFrame, request: dict) -> tuple[DataFrame, DataFrame]:
    """Forecast rows and the model table of one valid request."""
    cal = Calendar.daily(request["window_start"].date(), request["window_end"].date())
    label = request.get("key_label")
    rows = obs if label is None else S.constant_key(obs, label)
    horizon = int(request["horizon"])
    if request["model"] == "holtwinters":
        model_type = request["model_type"].lower()
        period = int(request["period"])
        packed = prepared_packed(rows, cal, KEYS, model_type, period, request["reducer"], request["fill"])
        table = HW.fit_models(packed, KEYS, model_type, period, "fit", horizon, partitions=False)
        fc = HW.forecasts(table, KEYS, cal.future_day)
    else:
        packed = prepared_packed(rows, cal, KEYS, "additive", PERIOD, request["reducer"], request["fill"])
        table = AR.auto_models(packed, KEYS, horizon, partitions=False)
        rows_ = table.where(F.col("status") == "ok").select(*KEYS, F.posexplode("forecast").alias("_i", "forecast"))
        step = F.col("_i") + 1
        fc = rows_.select(*KEYS, step.cast("int").alias("step"), cal.future_day(step).alias("day"), "forecast")
    run_id = F.lit(int(request["run_id"])).cast("long").alias("run_id")
    return fc.select(run_id, "key", "step", "day", "forecast"), table


def batch_forecast_runs(spark: SparkSession, data_dir: str, table_dir: str | None = None, concurrency: int = 4) -> DataFrame:
    """Run every valid request and return all their forecasts.

    Requests are checked first; then each run is written as its own part of
    a run-keyed table. A run that fails is logged and leaves no rows.
    """
    requests = valid_requests(spark, data_dir)
    table_dir = table_dir or new_job_dir(spark, "forecast-runs")
    obs = current_observations(spark, data_dir)

    def run_one(req):
        try:
            fc, _ = run_forecasts(obs, req)
            write_version(fc, table_dir, part=str(req["run_id"]))
        except Exception:  # one failing run must not stop the others
            log.exception("forecast run %s failed", req["run_id"])

    # Runs are independent Spark jobs; submitting a few at once keeps the
    # cluster busy while one run's small stages finish.
    with ThreadPoolExecutor(max_workers=max(1, min(concurrency, len(requests) or 1))) as pool:
        list(pool.map(run_one, requests))
    return read_latest(spark, table_dir, RUN_FORECAST_SCHEMA).select(*RUN_FORECAST_SCHEMA.names)


def request_by_id(spark: SparkSession, data_dir: str, run_id: int) -> dict:
    for req in valid_requests(spark, data_dir):
        if int(req["run_id"]) == int(run_id):
            return req
    raise ValueError(f"forecast run {run_id} is missing or refused")


#: Columns of the stored run table; those of the other model or kind of row are null.
RUN_TABLE = {
    "run_id": "bigint", "key": "string", "step": "int", "day": "date", "forecast": "double", "status": "string",
    "alpha": "double", "beta": "double", "gamma": "double", "sse": "double",
    "level": "double", "trend": "double", "season": "array<double>",
    "p": "int", "d": "int", "q": "int", "intercept": "double", "ar": "array<double>", "ma": "array<double>",
    "log_likelihood": "double", "aic": "double",
}


def write_run(spark: SparkSession, data_dir: str, run_id: int, table_dir: str) -> None:
    """Store one run's forecasts and model diagnostics, replacing earlier attempts.

    Both kinds of rows lie in one table keyed by run, told apart by ``rows``,
    so a single commit makes a new attempt the run's latest version: readers
    see the old pair or the new one, and other runs are untouched. The model is
    fitted once for both.
    """
    req = request_by_id(spark, data_dir, run_id)
    # Only the lines of the run's own window are read and deduplicated.
    within = Calendar.daily(req["window_start"].date(), req["window_end"].date())
    fc, table = run_forecasts(observations(spark, data_dir, within=within), req)
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    if req["model"] == "holtwinters":
        fc = HW.forecasts(table, KEYS, within.future_day, extra=["alpha", "beta", "gamma", "sse"])

    def rows(df: DataFrame, kind: str) -> DataFrame:
        known = df.withColumn("run_id", F.lit(int(run_id)))
        columns = [(F.col(c) if c in known.columns else F.lit(None)).cast(t).alias(c) for c, t in RUN_TABLE.items()]
        return known.select(F.lit(kind).alias("rows"), *columns)

    both = rows(fc, "forecasts").unionByName(rows(table.drop("forecast"), "diagnostics"))
    write_version(both, f"{table_dir}/runs", part=str(run_id), partition_by=["rows"])
    table.unpersist()


def stored_run(spark: SparkSession, table_dir: str, kind: str) -> DataFrame:
    """The stored ``forecasts`` or ``diagnostics`` of all runs."""
    return read_latest(spark, f"{table_dir}/runs").where(F.col("rows") == kind).select(*RUN_TABLE)


def forecast_table_write(spark: SparkSession, data_dir: str, table_dir: str | None = None, run_id: int = 1001) -> DataFrame:
    """Write run ``run_id`` to the run-keyed table and return its stored forecasts."""
    table_dir = table_dir or new_job_dir(spark, "forecast-tables")
    write_run(spark, data_dir, run_id, table_dir)
    return stored_run(spark, table_dir, "forecasts").where(F.col("run_id") == F.lit(run_id)).select(
        "run_id", "key", "step", "day", "forecast", "alpha", "beta", "gamma", "sse"
    )


class Stopped(RuntimeError):
    """Raised by :func:`resumable_predict` when asked to stop part-way."""


def resumable_predict(
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    buckets: int = 8,
    stop_after: int | None = None,
) -> DataFrame:
    """Fitted multiplicative forecasts per key that survive a restart.

    The prepared series are written once, tagged with a hash bucket of the
    key. Buckets are then fitted one by one; each bucket's forecasts are
    committed when complete, and a restart skips committed buckets, so keys
    finished before a stop keep their rows and none is written twice.
    ``stop_after`` stops after that many buckets of this call (for drills).
    """
    cal = standard_calendar()
    if "_" not in committed_parts(spark, f"{state_dir}/series"):
        obs = observations(spark, data_dir, within=cal)
        packed = prepared_packed(obs, cal, KEYS, "multiplicative", PERIOD)
        bucket = F.pmod(F.xxhash64(F.coalesce(F.col("key"), F.lit("\u0000null"))), F.lit(buckets)).cast("int")
        write_version(packed.withColumn("bucket", bucket), f"{state_dir}/series")
    series = read_latest(spark, f"{state_dir}/series")
    done = committed_parts(spark, f"{state_dir}/forecasts")
    written = 0
    for b in range(buckets):
        if str(b) in done:
            continue
        if stop_after is not None and written >= stop_after:
            raise Stopped(f"stopped after {written} buckets")
        part = series.where(F.col("bucket") == b).drop("bucket")
        table = HW.fit_models(part, KEYS, "multiplicative", PERIOD, "fit", HORIZON)
        out = HW.forecasts(table, KEYS, cal.future_day, extra=["alpha", "beta", "gamma", "sse"])
        write_version(out, f"{state_dir}/forecasts", part=str(b))
        written += 1
    return read_latest(spark, f"{state_dir}/forecasts").select(
        "key", "step", "day", "forecast", "alpha", "beta", "gamma", "sse"
    )


def forecast_resume(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """A resumable per-key forecast run (resumes if ``state_dir`` holds a stopped run)."""
    state_dir = state_dir or new_job_dir(spark, "forecast-resume")
    return resumable_predict(spark, data_dir, state_dir)


# Reference SQL of the request check (DuckDB, view ``forecast_runs``).
RUN_SETTINGS_CHECK_SQL = """
WITH r AS (
  SELECT run_id, CASE
    WHEN model IS NULL OR model NOT IN ('holtwinters', 'arima') THEN 'model'
    WHEN model = 'holtwinters' AND (model_type IS NULL OR lower(model_type) NOT IN ('additive', 'multiplicative')) THEN 'model_type'
    WHEN model = 'holtwinters' AND (period IS NULL OR period < 1) THEN 'period'
    WHEN horizon IS NULL OR horizon < 1 THEN 'horizon'
    WHEN fill IS NULL OR fill NOT IN ('linear', 'nearest', 'next', 'previous') THEN 'fill'
    WHEN reducer IS NULL OR reducer NOT IN ('sum', 'avg', 'min', 'max') THEN 'reducer'
    WHEN window_start IS NULL OR window_end IS NULL OR window_end < window_start THEN 'window'
  END AS reason FROM forecast_runs
)
SELECT run_id, reason IS NULL AS valid, reason FROM r
"""
