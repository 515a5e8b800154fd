"""Moving averages and seasonal decomposition with ordered windows.

All expressions are built-in window functions over ``Window.partitionBy(keys)
.orderBy(t)``: weighted sums of ``lag``/``lead`` terms, grouped means per
phase and least-squares lines via ``regr_slope``/``regr_intercept``. Every
window shares the series-key partitioning, so a chain of them costs one
exchange at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def season_kernel(period: int) -> list[float]:
    """Centred moving-average weights over one season.

    ``p`` weights of ``1/p`` for odd ``p``; ``p + 1`` weights for even ``p``
    with both ends halved.
    """
    if period < 1:
        raise ValueError("period must be at least 1")
    if period % 2:
        return [1.0 / period] * period
    w = [1.0 / period] * (period + 1)
    w[0] = w[-1] = 0.5 / period
    return w


def _ordered(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("t")


def shifted(col: str, offset: int, keys: Sequence[str]) -> Column:
    w = _ordered(keys)
    if offset == 0:
        return F.col(col)
    if offset > 0:
        return F.lead(col, offset).over(w)
    return F.lag(col, -offset).over(w)


def weighted_sum(col: str, weights: Sequence[float], offsets: Sequence[int], keys: Sequence[str]) -> Column:
    """``Σ w_k · y[t + o_k]`` in kernel order; null if any term is missing."""
    expr = None
    for w, o in zip(weights, offsets):
        term = F.lit(float(w)) * shifted(col, o, keys)
        expr = term if expr is None else expr + term
    return expr


def moving_average(long: DataFrame, keys: Sequence[str], weights: Sequence[float], value_col: str = "filled", out_col: str = "wma") -> DataFrame:
    """Kernel slid forward from each slot (not reversed): ``Σ w_k y[t+k]``."""
    offsets = list(range(len(weights)))
    return long.withColumn(out_col, weighted_sum(value_col, weights, offsets, keys))


def centered_average(long: DataFrame, keys: Sequence[str], period: int, value_col: str = "filled", out_col: str = "cma") -> DataFrame:
    """Centred moving average over one season; null where the window is incomplete."""
    w = season_kernel(period)
    r = len(w) // 2
    return long.withColumn(out_col, weighted_sum(value_col, w, range(-r, r + 1), keys))


def detrended(value: Column, trend: Column, model_type: str) -> Column:
    """``value - trend`` or ``value / trend`` (null when trend is 0)."""
    if model_type == "multiplicative":
        return F.when(trend != F.lit(0.0), value / trend)
    return value - trend


def classical(long: DataFrame, keys: Sequence[str], period: int, value_col: str = "filled") -> DataFrame:
    """Additive decomposition of the whole series.

    ``trend`` is the centred moving average; ``figure[j]`` the mean of
    ``y - trend`` over phase ``j`` where the trend exists; ``season`` the
    figure minus the mean of the ``period`` figures; ``remainder`` is
    ``y - trend - season`` (null where the trend is).
    """
    base = centered_average(long, keys, period, value_col, "trend")
    phase = F.col("t") % F.lit(period)
    det = F.col(value_col) - F.col("trend")
    staged = base.withColumn("_ph", phase).withColumn("_fig", F.avg(det).over(Window.partitionBy(*keys, "_ph")))
    # Slots 0..period-1 hold each phase exactly once.
    mean_fig = F.avg(F.when(F.col("t") < F.lit(period), F.col("_fig"))).over(Window.partitionBy(*keys))
    out = staged.withColumn("season", F.col("_fig") - mean_fig)
    out = out.withColumn("remainder", F.col(value_col) - F.col("trend") - F.col("season"))
    return out.drop("_ph", "_fig")


def initial_state(long: DataFrame, keys: Sequence[str], period: int, n: int, value_col: str = "filled") -> DataFrame:
    """Holt-Winters starting state per key from its first two seasons, in one pass.

    Returns ``(keys..., status_additive, status_multiplicative, level, trend,
    season_additive, season_multiplicative)``: the series status over the
    whole series (window aggregates), then over the first ``2p`` slots the
    centred average ``m``, the least-squares line through it and the mean
    detrended value per phase, all as one grouped aggregate per key. Seasons
    are arrays in phase order.
    """
    from daycast.operators.series import status_over_rows

    tagged = long.select(
        *keys, "t", F.col(value_col).alias("_y"),
        status_over_rows(long, keys, "additive", period, n, value_col).alias("_sa"),
        status_over_rows(long, keys, "multiplicative", period, n, value_col).alias("_sm"),
    )
    first = centered_average(tagged.where(F.col("t") < F.lit(2 * period)), keys, period, "_y", "_m")
    r = len(season_kernel(period)) // 2
    first = first.where(F.col("_m").isNotNull())
    phase = F.col("t") % F.lit(period)
    add = F.col("_y") - F.col("_m")
    mult = detrended(F.col("_y"), F.col("_m"), "multiplicative")
    x = (F.col("t") - F.lit(r - 1)).cast("double")
    aggs = [
        F.first("_sa").alias("status_additive"),
        F.first("_sm").alias("status_multiplicative"),
        F.regr_intercept(F.col("_m"), x).alias("level"),
        F.regr_slope(F.col("_m"), x).alias("trend"),
    ]
    aggs += [F.avg(F.when(phase == j, add)).alias(f"_fa{j}") for j in range(period)]
    aggs += [F.avg(F.when(phase == j, mult)).alias(f"_fm{j}") for j in range(period)]
    per_key = first.groupBy(*keys).agg(*aggs)

    def total(prefix):
        expr = F.col(f"{prefix}0")
        for j in range(1, period):
            expr = expr + F.col(f"{prefix}{j}")
        return expr

    mean_a = total("_fa") / F.lit(float(period))
    mean_m = total("_fm") / F.lit(float(period))
    return per_key.select(
        *keys, "status_additive", "status_multiplicative", "level", "trend",
        F.array(*[F.col(f"_fa{j}") - mean_a for j in range(period)]).alias("season_additive"),
        F.array(*[F.col(f"_fm{j}") / mean_m for j in range(period)]).alias("season_multiplicative"),
    )


def initial_state_by_type(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key and model type whose status is ``ok``:
    ``(keys..., model_type, level, trend, season)``."""
    both = F.array(
        F.struct(F.lit("additive").alias("model_type"), F.col("status_additive").alias("status"), F.col("season_additive").alias("season")),
        F.struct(F.lit("multiplicative").alias("model_type"), F.col("status_multiplicative").alias("status"), F.col("season_multiplicative").alias("season")),
    )
    rows = state.select(*keys, "level", "trend", F.explode(both).alias("_s"))
    return rows.where(F.col("_s.status") == "ok").select(
        *keys, F.col("_s.model_type").alias("model_type"), "level", "trend", F.col("_s.season").alias("season")
    )
