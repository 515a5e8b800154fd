"""Text output of forecasts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daycast.functions.text import shortest_decimal


def folder_name(prefix: str, when: dt.datetime | None = None) -> str:
    """``prefix`` followed by the run time as ``yyyy-MM-dd HH-mm-ss`` (24-hour)."""
    when = when or dt.datetime.now()
    return f"{prefix}{when.strftime('%Y-%m-%d %H-%M-%S')}"


def forecast_line(key: Column, day: Column, forecast: Column) -> Column:
    """``key,yyyy-MM-dd,forecast``; an empty key field for a null key.

    The forecast is written as the shortest decimal that reads back as the
    same double.
    """
    return F.concat_ws(
        ",",
        F.coalesce(key.cast("string"), F.lit("")),
        F.date_format(day, "yyyy-MM-dd"),
        shortest_decimal(forecast),
    )


def write_lines(
    rows: DataFrame,
    prefix: str,
    keys: Sequence[str] = ("key",),
    order: Sequence[str] = ("key", "step"),
    line: Column | None = None,
    when: dt.datetime | None = None,
) -> str:
    """Write one text line per row into a new folder; returns its path.

    Rows are range-partitioned by key and sorted by key and step within each
    file, so files hold contiguous keys in order. An existing folder is never
    overwritten: the write fails instead.
    """
    path = folder_name(prefix, when)
    line = line if line is not None else forecast_line(F.col("key"), F.col("day"), F.col("forecast"))
    out = rows.repartitionByRange(*keys).sortWithinPartitions(*order).select(line.alias("value"))
    out.write.mode("errorifexists").text(path)
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))
