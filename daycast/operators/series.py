"""Observations to regular series: binding, windows, alignment, packing.

The long form ``(keys..., t, value)`` holds one row per key and calendar slot.
The packed form ``(keys..., values array<double>, observed int)`` holds one
row per key with its whole series, which is what the model kernels consume.

Alignment first reduces rows to one per key and slot with a grouped
aggregate, whose partial aggregation runs before the shuffle: a key with a
large share of all rows still sends only one partial row per slot and map
task. Only then are the (few) slot rows of a key gathered, so no task ever
holds more than one calendar's worth of values per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from daycast.functions.calendar import Calendar

REDUCERS = {
    "sum": F.sum,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
}

MODEL_TYPES = ("additive", "multiplicative")


def bind_observations(
    df: DataFrame,
    time_col: str,
    value_col: str,
    key_cols: Sequence[str] = (),
    key_label: str | None = None,
    key_name: str = "key",
) -> DataFrame:
    """Name the time, key and value columns of any table.

    With ``key_label`` the whole input is one series whose key column
    ``key_name`` holds that label on every row.
    """
    if key_label is not None:
        keys = [F.lit(key_label).cast("string").alias(key_name)]
    else:
        keys = [F.col(k) for k in key_cols]
    return df.select(*keys, F.col(time_col).alias("ts"), F.col(value_col).cast("double").alias("value"))


def constant_key(obs: DataFrame, label: str, key_name: str = "key") -> DataFrame:
    """Treat the whole table as one series labelled ``label``."""
    return obs.withColumn(key_name, F.lit(label).cast("string"))


def training_window(obs: DataFrame, calendar: Calendar, ts_col: str = "ts") -> DataFrame:
    """Keep rows whose time falls in a slot of the calendar."""
    return obs.where(calendar.contains(F.col(ts_col)))


def reduce_slots(
    obs: DataFrame,
    calendar: Calendar,
    keys: Sequence[str],
    reducer: str = "sum",
    ts_col: str = "ts",
    value_col: str = "value",
) -> DataFrame:
    """One row per key and occupied slot: ``(keys..., t, value)``.

    ``value`` reduces the non-null values of the slot; it is null when the
    slot has rows but none with a value.
    """
    if reducer not in REDUCERS:
        raise ValueError(f"unknown reducer {reducer!r}; use one of {sorted(REDUCERS)}")
    inside = training_window(obs, calendar, ts_col)
    slot = calendar.slot_of(F.col(ts_col)).alias("t")
    return (
        inside.select(*keys, slot, F.col(value_col).alias("value"))
        .groupBy(*keys, "t")
        .agg(REDUCERS[reducer]("value").alias("value"))
    )


def densify(slot_values: DataFrame, calendar: Calendar, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Every slot of the calendar for every key present; empty slots are null.

    A key's occupied slots (at most ``n``) are gathered and sorted; the full
    calendar is then built in one linear pass: each occupied slot is preceded
    by a run of nulls as long as the gap before it, and the runs are
    flattened and padded to ``n``. No join or cross product is needed. With
    ``partitions`` the slot rows are hash-partitioned by key into that many
    tasks first; later windows, packing and model fitting on the same key
    reuse this partitioning.
    """
    n = calendar.n
    if partitions:
        slot_values = slot_values.repartition(partitions, *keys) if keys else slot_values.repartition(partitions)
    by_key = slot_values.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("t", "value"))).alias("_e"))
    entries = F.col("_e")
    nothing = F.lit(None).cast("double")

    def piece(e, j):
        prev_t = F.when(j == 0, F.lit(-1)).otherwise(F.element_at(entries, j)["t"])
        return F.concat(F.array_repeat(nothing, e["t"] - prev_t - 1), F.array(e["value"]))

    last_t = F.element_at(entries, -1)["t"]
    dense = F.concat(F.flatten(F.transform(entries, piece)), F.array_repeat(nothing, F.lit(n - 1) - last_t))
    return by_key.select(*keys, F.posexplode(dense).alias("t", "value"))


def align(
    obs: DataFrame,
    calendar: Calendar,
    keys: Sequence[str],
    reducer: str = "sum",
    ts_col: str = "ts",
    value_col: str = "value",
    partitions: int | None = None,
) -> DataFrame:
    """Long form on the calendar: ``(keys..., t, value)``."""
    return densify(reduce_slots(obs, calendar, keys, reducer, ts_col, value_col), calendar, keys, partitions)


def pack(long: DataFrame, keys: Sequence[str], value_col: str = "filled", raw_col: str = "value", with_seen: bool = False) -> DataFrame:
    """One row per key: its series as a time-ordered array.

    ``observed`` counts the non-null raw values; with ``with_seen``, the array
    ``seen`` tells where they are. Long rows of one key must cover
    ``t = 0..n-1``; null values stay in place.
    """
    raw = [F.col(raw_col).isNotNull().alias("seen")] if with_seen else []
    entries = F.array_sort(F.collect_list(F.struct(F.col("t"), F.col(value_col).alias("v"), *raw)))
    return long.groupBy(*keys).agg(
        F.transform(entries, lambda x: x["v"]).alias("values"),
        *([F.transform(entries, lambda x: x["seen"]).alias("seen")] if with_seen else []),
        F.count(raw_col).cast("int").alias("observed"),
    )


def _is_non_finite(x: Column) -> Column:
    return F.isnan(x) | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf")))


def status_column(model_type: str, period: int, values: str = "values", observed: str = "observed") -> Column:
    """Why a packed series cannot be modelled, or ``ok``.

    In order: ``too_short`` (fewer than two seasons of slots), ``has_gaps``
    (no observation, so values stay null), ``non_finite`` (an infinite or NaN
    value), ``non_positive`` (multiplicative models need positive values).
    """
    model_type = check_model_type(model_type)
    v = F.col(values)
    status = (
        F.when(F.size(v) < F.lit(2 * period), F.lit("too_short"))
        .when((F.col(observed) == 0) | F.exists(v, lambda x: x.isNull()), F.lit("has_gaps"))
        .when(F.exists(v, _is_non_finite), F.lit("non_finite"))
    )
    if model_type == "multiplicative":
        status = status.when(F.exists(v, lambda x: x <= F.lit(0.0)), F.lit("non_positive"))
    return status.otherwise(F.lit("ok"))


def check_model_type(model_type: str) -> str:
    if model_type is None or model_type.strip().lower() not in MODEL_TYPES:
        raise ValueError(f"unknown Holt-Winters model type {model_type!r}")
    return model_type.strip().lower()


def series_status(packed: DataFrame, keys: Sequence[str], period: int, model_types: Sequence[str] = MODEL_TYPES) -> DataFrame:
    """One row per key and model type with ``status`` and ``observed``."""
    per_type = F.array(
        *[F.struct(F.lit(m).alias("model_type"), status_column(m, period).alias("status")) for m in model_types]
    )
    rows = packed.select(*keys, "observed", F.explode(per_type).alias("_s"))
    return rows.select(*keys, "_s.model_type", "_s.status", "observed")


def gap_profile(aligned: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Missing slots per key: count, leading, trailing, longest inner run."""
    w = Window.partitionBy(*keys).orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.col("value").isNotNull()
    prev_obs = F.last(F.when(seen, F.col("t")), ignorenulls=True).over(w)
    marked = aligned.select(*keys, "t", "value", F.when(seen, F.col("t") - prev_obs - 1).alias("_gap"))
    agg = marked.groupBy(*keys).agg(
        F.count("value").cast("int").alias("observed"),
        F.min(F.when(seen, F.col("t"))).alias("_first"),
        F.max(F.when(seen, F.col("t"))).alias("_last"),
        F.max("_gap").alias("_inner"),
    )
    return agg.select(
        *keys,
        "observed",
        (F.lit(n) - F.col("observed")).cast("int").alias("missing"),
        F.coalesce(F.col("_first"), F.lit(n)).cast("int").alias("leading"),
        F.coalesce(F.lit(n - 1) - F.col("_last"), F.lit(n)).cast("int").alias("trailing"),
        F.coalesce(F.col("_inner"), F.lit(0)).cast("int").alias("longest_inner"),
    )


def status_over_rows(
    long: DataFrame,
    keys: Sequence[str],
    model_type: str,
    period: int,
    n: int,
    value_col: str = "filled",
    raw_col: str = "value",
) -> Column:
    """The :func:`status_column` rule evaluated on long rows of a key.

    Uses whole-partition window aggregates over the series key, so the
    status reaches every row without a join.
    """
    model_type = check_model_type(model_type)
    w = Window.partitionBy(*keys)
    v = F.col(value_col)
    status = (
        F.when(F.lit(n) < F.lit(2 * period), F.lit("too_short"))
        .when(
            (F.count(raw_col).over(w) == 0) | (F.max(v.isNull().cast("int")).over(w) == 1),
            F.lit("has_gaps"),
        )
        .when(F.max(_is_non_finite(v).cast("int")).over(w) == 1, F.lit("non_finite"))
    )
    if model_type == "multiplicative":
        status = status.when(F.max((v <= F.lit(0.0)).cast("int")).over(w) == 1, F.lit("non_positive"))
    return status.otherwise(F.lit("ok"))


def forecast_calendar(keys_df: DataFrame, keys: Sequence[str], calendar: Calendar, horizon: int) -> DataFrame:
    """Slot labels over the history and the forecast horizon, per key.

    ``(keys..., t, slot, label, is_forecast)`` for ``t = 0..n-1+horizon``;
    ``label`` is ``yyyy-MM-dd HH:mm:ss`` and ``is_forecast`` marks the
    ``horizon`` slots after the calendar.
    """
    if horizon < 0:
        raise ValueError("horizon must not be negative")
    total = calendar.n + horizon
    rows = keys_df.select(*keys).distinct().select(*keys, F.explode(F.sequence(F.lit(0), F.lit(total - 1))).alias("t"))
    slot = calendar.slot_time(F.col("t"))
    return rows.select(
        *keys, "t", slot.alias("slot"),
        F.date_format(slot, "yyyy-MM-dd HH:mm:ss").alias("label"),
        (F.col("t") >= F.lit(calendar.n)).alias("is_forecast"),
    )
