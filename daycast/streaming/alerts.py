"""Report days whose declared value leaves the range that was forecast for them.

The stream keeps daily values current. Each batch judges the days that it
touched anew, so an alert that later rows make untrue is withdrawn by the next
entry for its day. Entries are committed per batch; a batch that runs again after
a stop replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from daycast.sources.store import read_latest, write_version
from daycast.streaming.declarations import DAILY_SCHEMA, DeclarationStream

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField("side", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


class AlertStream(DeclarationStream):
    """A declaration stream that compares each day with its forecast range.

    ``ranges`` is a static table ``(key, day, forecast, low95, high95)``.
    """

    def __init__(self, state_dir: str, ranges: DataFrame):
        super().__init__(state_dir)
        self.ranges = ranges

    @property
    def alert_dir(self) -> str:
        return f"{self.state_dir}/alerts"

    def _batch(self, lines: DataFrame, batch_id: int) -> None:
        super()._batch(lines, batch_id)
        # Only the days that this batch has just written are judged.
        days = read_latest(lines.sparkSession, self.daily_dir, DAILY_SCHEMA, part=str(batch_id))
        write_version(judged(days, self.ranges), self.alert_dir, part=str(batch_id))


def judged(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Days that have a range, with the ``side`` on which their value leaves it; null where it doesn't.

    A value on a bound, a day without a value and a range without bounds give no side.
    """
    known = ranges.select(F.col("key").alias("_key"), F.col("day").alias("_day"), "forecast", "low95", "high95")
    both = days.join(known, F.col("key").eqNullSafe(F.col("_key")) & (F.col("day") == F.col("_day")))
    value = F.col("sum_value")
    side = F.when(value < F.col("low95"), F.lit("low")).when(value > F.col("high95"), F.lit("high"))
    return both.select("key", "day", value.alias("value"), "forecast", side.alias("side"), "batch_id")


def alert_view(spark: SparkSession, alert_dir: str) -> DataFrame:
    """The alerts that hold after the latest batch: ``(key, day, value, forecast, side)``."""
    entries = read_latest(spark, alert_dir, ALERT_SCHEMA)
    last = entries.groupBy("key", "day").agg(F.max_by(F.struct("value", "forecast", "side"), "batch_id").alias("r"))
    return last.select("key", "day", "r.*").where(F.col("side").isNotNull())
