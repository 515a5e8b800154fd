"""Daily series of declared value per key, ready for modelling.

The chain is: current declaration lines -> observations ``(key, ts, value)``
-> rows inside the window -> one value per key and day -> every window day
per key -> gaps filled -> packed per key with a status. Every model job
starts from :func:`prepared_packed`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from daycast.functions.calendar import Calendar
from daycast.operators import fill as fill_ops
from daycast.operators import series as S
from daycast.sources.declarations import current_lines
from daycast.sources.tables import read_table

# The training window of the standard daily jobs: the first half of 2018.
TRAIN_FIRST_DAY = "2018-01-01"
TRAIN_LAST_DAY = "2018-06-30"
HORIZON = 31
PERIOD = 7


def standard_calendar() -> Calendar:
    return Calendar.daily(TRAIN_FIRST_DAY, TRAIN_LAST_DAY)


def observations(
    spark: SparkSession,
    data_dir: str,
    key_cols: Sequence[str] = ("key",),
    key_label: str | None = None,
    within: Calendar | None = None,
) -> DataFrame:
    """Current declaration lines as ``(keys..., ts, value)``.

    With ``within``, only lines accepted inside that calendar are returned,
    and the time filter reaches the file scan (see ``current_lines``).
    """
    cols = ["acpt_date", "price"] + ([] if key_label is not None else list(key_cols))
    raw = read_table(spark, data_dir, "declarations")
    where = within.contains(F.col("acpt_date")) if within is not None else None
    cur = current_lines(raw, cols, where)
    return S.bind_observations(cur, "acpt_date", "price", key_cols, key_label)


def aligned(
    obs: DataFrame,
    calendar: Calendar,
    keys: Sequence[str] = ("key",),
    reducer: str = "sum",
    partitions: int | None = None,
) -> DataFrame:
    """``(keys..., t, value)`` over the whole calendar."""
    return S.align(obs, calendar, list(keys), reducer, partitions=partitions)


def prepared_long(
    obs: DataFrame,
    calendar: Calendar,
    keys: Sequence[str] = ("key",),
    reducer: str = "sum",
    fill: str = "linear",
    partitions: int | None = None,
) -> DataFrame:
    """Aligned rows plus ``filled``: the method's fill with edges held."""
    fill_ops.check_fill(fill)
    return fill_ops.fill(aligned(obs, calendar, keys, reducer, partitions), list(keys), fill, hold_edges=True)


def prepared_packed(
    obs: DataFrame,
    calendar: Calendar,
    keys: Sequence[str] = ("key",),
    model_type: str = "additive",
    period: int = PERIOD,
    reducer: str = "sum",
    fill: str = "linear",
    with_seen: bool = False,
) -> DataFrame:
    """``(keys..., values, observed, status)``: model input per key.

    With ``with_seen``, ``seen`` tells which values were observed, not filled.

    Keys are spread over the model tasks at the alignment step, so filling,
    packing and fitting share one partitioning; pass ``partitions=False``
    to the model operators.
    """
    from daycast.session import model_partitions

    parts = model_partitions(obs.sparkSession)
    packed = S.pack(prepared_long(obs, calendar, keys, reducer, fill, parts), list(keys), with_seen=with_seen)
    return packed.withColumn("status", S.status_column(model_type, period))


def standard_packed(spark: SparkSession, data_dir: str, model_type: str, key_cols=("key",), key_label=None, calendar=None) -> DataFrame:
    """The standard prepared series (daily sum, linear fill, held edges)."""
    cal = calendar or standard_calendar()
    obs = observations(spark, data_dir, key_cols, key_label, within=cal)
    keys = list(key_cols) if key_label is None else ["key"]
    return prepared_packed(obs, cal, keys, model_type, PERIOD)
