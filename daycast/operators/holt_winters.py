"""Holt-Winters per key, as Spark operators over packed series.

The recurrence depends on its own previous output, so it is not a window
aggregate. Each operator therefore hands packed series (one row per key) to
a vectorised NumPy kernel through ``mapInPandas``: Arrow moves a batch of
keys to the Python worker, the kernel scores all of them (and, when
searching, all candidate parameters) at once, and the results come back as
arrays that Spark explodes into rows. Series are spread over a fixed number
of tasks by key, because the work is CPU-bound while the bytes are few.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from daycast.operators import hw_kernel
from daycast.operators.series import check_model_type

_ARR = T.ArrayType(T.DoubleType())


def check_params(params):
    """``'fit'``, ``'grid'`` or a fixed ``(alpha, beta, gamma)`` in ``[0, 1]``."""
    if isinstance(params, str):
        if params not in ("fit", "grid"):
            raise ValueError(f"unknown parameter choice {params!r}")
        return params
    a, b, g = (float(x) for x in params)
    for x in (a, b, g):
        if not 0.0 <= x <= 1.0:
            raise ValueError("smoothing parameters must lie in [0, 1]")
    return (a, b, g)


def _check_period(period: int) -> int:
    if period is None or int(period) < 1:
        raise ValueError("period must be at least 1")
    return int(period)


def _check_horizon(horizon: int) -> int:
    if horizon is None or int(horizon) < 1:
        raise ValueError("horizon must be at least 1")
    return int(horizon)


def spread(packed: DataFrame, keys: Sequence[str], partitions: int | None) -> DataFrame:
    """Hash-spread packed series over ``partitions`` tasks by key.

    An explicit count keeps adaptive execution from merging these small but
    CPU-heavy partitions into one.
    """
    if partitions is None:
        from daycast.session import model_partitions

        partitions = model_partitions(packed.sparkSession)
    return packed.repartition(partitions, *keys) if keys else packed.repartition(partitions)


def _model_input(packed: DataFrame, keys: Sequence[str], partitions) -> DataFrame:
    """Packed series for a kernel: spread by key unless ``partitions`` is
    ``False`` (the input already is, as :func:`prepared_packed` leaves it)."""
    cols = packed.select(*keys, "values", "status")
    if partitions is False:
        return cols
    return spread(cols, keys, partitions)


def model_schema(packed: DataFrame, keys: Sequence[str], components: bool) -> T.StructType:
    fields = [packed.schema[k] for k in keys]
    fields += [
        T.StructField("status", T.StringType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("beta", T.DoubleType()),
        T.StructField("gamma", T.DoubleType()),
        T.StructField("sse", T.DoubleType()),
        T.StructField("level", T.DoubleType()),
        T.StructField("trend", T.DoubleType()),
        T.StructField("season", _ARR),
        T.StructField("forecast", _ARR),
    ]
    if components:
        fields += [
            T.StructField("c_fitted", _ARR),
            T.StructField("c_level", _ARR),
            T.StructField("c_trend", _ARR),
            T.StructField("c_season", _ARR),
            T.StructField("c_value", _ARR),
        ]
    return T.StructType(fields)


def _model_fn(keys, period, multiplicative, params, horizon, components):
    def apply(batches):
        for pdf in batches:
            m = len(pdf)
            out = {k: pdf[k] for k in keys}
            out["status"] = pdf["status"]
            cols = {c: np.full(m, np.nan) for c in ("alpha", "beta", "gamma", "sse", "level", "trend")}
            arrays = {c: [None] * m for c in ("season", "forecast")}
            if components:
                arrays.update({c: [None] * m for c in ("c_fitted", "c_level", "c_trend", "c_season", "c_value")})
            ok = np.nonzero((pdf["status"] == "ok").to_numpy())[0]
            lengths = {}
            for i in ok:
                lengths.setdefault(len(pdf["values"].iat[i]), []).append(i)
            for _, rows in sorted(lengths.items()):
                rows = np.asarray(rows)
                Y = np.stack([np.asarray(pdf["values"].iat[i], dtype=np.float64) for i in rows])
                if params == "fit":
                    P, _, _ = hw_kernel.fit(Y, period, multiplicative)
                elif params == "grid":
                    P, _ = hw_kernel.grid_search(Y, period, multiplicative)
                else:
                    P = np.tile(np.asarray(params, dtype=np.float64), (len(rows), 1))
                r = hw_kernel.run(Y, P[:, 0], P[:, 1], P[:, 2], period, multiplicative, horizon)
                for name, idx in (("alpha", 0), ("beta", 1), ("gamma", 2)):
                    cols[name][rows] = P[:, idx]
                cols["sse"][rows] = r["sse"]
                cols["level"][rows] = r["L"]
                cols["trend"][rows] = r["B"]
                for j, i in enumerate(rows):
                    arrays["season"][i] = r["last_season"][j].tolist()
                    arrays["forecast"][i] = r["forecast"][j].tolist()
                    if components:
                        arrays["c_fitted"][i] = r["fitted"][j].tolist()
                        arrays["c_level"][i] = r["level"][j].tolist()
                        arrays["c_trend"][i] = r["trend"][j].tolist()
                        arrays["c_season"][i] = r["season"][j].tolist()
                        arrays["c_value"][i] = Y[j].tolist()
            for c, v in cols.items():
                out[c] = v
            for c, v in arrays.items():
                out[c] = v
            frame = pd.DataFrame(out)
            # Parameters and state of keys that were not fitted are null.
            for c in cols:
                frame[c] = frame[c].astype("float64").where(frame["status"] == "ok", None)
            yield frame

    return apply


def fit_models(
    packed: DataFrame,
    keys: Sequence[str],
    model_type: str,
    period: int,
    params="fit",
    horizon: int = 1,
    components: bool = False,
    partitions: int | bool | None = None,
) -> DataFrame:
    """The model table: one row per key of ``packed``.

    ``packed`` holds ``(keys..., values, status)``. Keys whose status is
    ``ok`` get ``alpha``, ``beta``, ``gamma`` (fitted, grid-searched or
    given), ``sse``, the final ``level`` and ``trend``, the last ``period``
    seasons in time order and the ``horizon`` forecasts; the others keep
    their status and null model fields. With ``components`` the per-step
    fitted, level, trend and season arrays are added. ``partitions``: how
    many tasks to spread keys over (default: by the session), or ``False``
    when ``packed`` is already spread by key.
    """
    model_type = check_model_type(model_type)
    period = _check_period(period)
    horizon = _check_horizon(horizon)
    params = check_params(params)
    source = _model_input(packed, keys, partitions)
    fn = _model_fn(list(keys), period, model_type == "multiplicative", params, horizon, components)
    return source.mapInPandas(fn, model_schema(packed, keys, components))


def forecasts(models: DataFrame, keys: Sequence[str], future_day=None, extra: Sequence[str] = ()) -> DataFrame:
    """One row per ``ok`` key and step: ``(keys..., step, [day], forecast, *extra)``."""
    rows = models.where(F.col("status") == "ok").select(
        *keys, *extra, F.posexplode("forecast").alias("_pos", "forecast")
    )
    step = (F.col("_pos") + 1).cast("int").alias("step")
    cols = [*keys, step]
    if future_day is not None:
        cols.append(future_day(F.col("_pos") + 1).alias("day"))
    return rows.select(*cols, "forecast", *extra)


def components(models: DataFrame, keys: Sequence[str], period: int, extra: Sequence[str] = ()) -> DataFrame:
    """Per-step rows ``(keys..., *extra, t, fitted, level, trend, season, value)``.

    Before the first full season only the initial season is defined; level,
    trend and fitted are null there.
    """
    zipped = F.arrays_zip(
        F.col("c_fitted").alias("fitted"),
        F.col("c_level").alias("level"),
        F.col("c_trend").alias("trend"),
        F.col("c_season").alias("season"),
        F.col("c_value").alias("value"),
    )
    rows = models.where(F.col("status") == "ok").select(*keys, *extra, F.posexplode(zipped).alias("t", "_c"))
    early = F.col("t") < F.lit(period)
    return rows.select(
        *keys,
        *extra,
        "t",
        F.when(~early, F.col("_c.fitted")).alias("fitted"),
        F.when(~early, F.col("_c.level")).alias("level"),
        F.when(~early, F.col("_c.trend")).alias("trend"),
        F.col("_c.season").alias("season"),
        F.col("_c.value").alias("value"),
    )
