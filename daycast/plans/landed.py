"""Jobs over landed CSV lines: scan, quarantine and the batch forecast job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from daycast.operators import arima as AR
from daycast.operators import holt_winters as HW
from daycast.plans.prepare import HORIZON, PERIOD, prepared_packed, standard_calendar
from daycast.sources import landed_csv
from daycast.sources.sinks import read_lines, write_lines
from daycast.sources.tables import read_table

KEYS = ["key"]
MODELS = ("holtwinters", "arima")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observation rows of every landed file, bound by header names."""
    return landed_csv.scan(read_table(spark, data_dir, "landed_csv"))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that cannot be read, with the reason."""
    return landed_csv.quarantine(read_table(spark, data_dir, "landed_csv"))


def check_model_name(model: str) -> str:
    if model not in MODELS:
        raise ValueError(f"unknown model {model!r}; use 'holtwinters' or 'arima'")
    return model


def forecast_landed(spark: SparkSession, data_dir: str, model: str = "holtwinters") -> DataFrame:
    """Forecast rows for every key of the landed files (all rows count).

    ``holtwinters``: fitted multiplicative, period 7, with ``alpha``,
    ``beta``, ``gamma`` and ``sse``; ``arima``: the automatic model with its
    order.
    """
    check_model_name(model)
    cal = standard_calendar()
    rows = csv_scan(spark, data_dir).select("key", F.col("acpt_date").alias("ts"), F.col("price").alias("value"))
    if model == "holtwinters":
        packed = prepared_packed(rows, cal, KEYS, "multiplicative", PERIOD)
        table = HW.fit_models(packed, KEYS, "multiplicative", PERIOD, "fit", HORIZON, partitions=False)
        return HW.forecasts(table, KEYS, cal.future_day, extra=["alpha", "beta", "gamma", "sse"])
    from daycast.plans.arima import predict_output

    packed = prepared_packed(rows, cal, KEYS, "additive", PERIOD)
    return predict_output(AR.auto_models(packed, KEYS, HORIZON, partitions=False), KEYS, cal)


def batch_forecast_to_text(spark: SparkSession, data_dir: str, prefix: str, model: str = "holtwinters"):
    """The batch job: landed CSV in, one ``key,day,forecast`` line per value out.

    Returns the forecast rows (persisted, so the text and the returned rows
    come from one fit) and the folder written.
    """
    check_model_name(model)
    out = forecast_landed(spark, data_dir, model).persist()
    path = write_lines(out, prefix)
    return out, path


def batch_forecast_job(spark: SparkSession, data_dir: str, model: str = "holtwinters", prefix: str | None = None) -> DataFrame:
    """Landed CSV to text forecasts by model name; returns the forecast rows."""
    from daycast.session import shared_dir

    check_model_name(model)
    prefix = prefix or f"{shared_dir(spark)}/batch-forecast-"
    out, _ = batch_forecast_to_text(spark, data_dir, prefix, model)
    return out


def forecast_text_sink(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """Write fixed-parameter Holt-Winters forecasts as text; return the lines read back."""
    from daycast.plans.holt_winters import hw_forecast
    from daycast.session import shared_dir

    prefix = prefix or f"{shared_dir(spark)}/forecast-text-"
    path = write_lines(hw_forecast(spark, data_dir), prefix)
    return read_lines(spark, path)
