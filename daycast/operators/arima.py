"""ARIMA per key, as Spark operators over packed series.

Like Holt-Winters, residuals depend on earlier residuals, so each operator
passes batches of packed series (one row per key) through ``mapInPandas`` to
the NumPy kernel in :mod:`daycast.operators.arima_kernel`, which works on a
whole batch of keys at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from daycast.operators import arima_kernel as AK
from daycast.operators.holt_winters import _check_horizon, _model_input

_ARR = T.ArrayType(T.DoubleType())


def _ok_groups(pdf):
    """Row positions of ``ok`` series grouped by series length."""
    groups = {}
    for i in np.nonzero((pdf["status"] == "ok").to_numpy())[0]:
        groups.setdefault(len(pdf["values"].iat[i]), []).append(i)
    for length, rows in sorted(groups.items()):
        rows = np.asarray(rows)
        yield rows, np.stack([np.asarray(pdf["values"].iat[i], dtype=np.float64) for i in rows])


def shortest_text(x: float) -> str:
    """Shortest decimal text that reads back as the same double."""
    return repr(float(x))


def _auto_fn(keys, horizon):
    def apply(batches):
        for pdf in batches:
            m = len(pdf)
            out = {k: pdf[k] for k in keys}
            out["status"] = pdf["status"]
            cols = {c: [None] * m for c in ("p", "d", "q", "intercept", "ar", "ma", "log_likelihood", "aic", "coefficients", "forecast")}
            for rows, Y in _ok_groups(pdf):
                fits = AK.auto_fit(Y)
                for j, i in enumerate(rows):
                    f = fits[j]
                    c = 0.0 if f["intercept"] is None else f["intercept"]
                    fc = AK.forecast(Y[j : j + 1], f["d"], [c], [f["ar"]], [f["ma"]], horizon)[0]
                    for name in ("p", "d", "q", "intercept", "ar", "ma", "log_likelihood", "aic"):
                        cols[name][i] = f[name]
                    coefs = ([f["intercept"]] if f["intercept"] is not None else []) + f["ar"] + f["ma"]
                    cols["coefficients"][i] = ",".join(shortest_text(x) for x in coefs)
                    cols["forecast"][i] = fc.tolist()
            for c, v in cols.items():
                out[c] = v
            frame = pd.DataFrame(out)
            for c in ("p", "d", "q"):
                frame[c] = frame[c].astype("Int32")
            yield frame

    return apply


def auto_models(packed: DataFrame, keys: Sequence[str], horizon: int = 31, partitions: int | None = None) -> DataFrame:
    """Model table: order, coefficients, likelihood, AIC and forecasts per key.

    ``packed`` holds ``(keys..., values, status)``; only ``ok`` keys are
    fitted, the others keep their status and null fields.
    """
    horizon = _check_horizon(horizon)
    schema = T.StructType(
        [packed.schema[k] for k in keys]
        + [
            T.StructField("status", T.StringType()),
            T.StructField("p", T.IntegerType()),
            T.StructField("d", T.IntegerType()),
            T.StructField("q", T.IntegerType()),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("ar", _ARR),
            T.StructField("ma", _ARR),
            T.StructField("log_likelihood", T.DoubleType()),
            T.StructField("aic", T.DoubleType()),
            T.StructField("coefficients", T.StringType()),
            T.StructField("forecast", _ARR),
        ]
    )
    source = _model_input(packed, keys, partitions)
    return source.mapInPandas(_auto_fn(list(keys), horizon), schema)


def _fixed_fn(keys, order, c, phi, theta, horizon):
    p, d, q = order

    def apply(batches):
        for pdf in batches:
            m = len(pdf)
            out = {k: pdf[k] for k in keys}
            out["status"] = pdf["status"]
            cols = {c_: [None] * m for c_ in ("w", "e", "m", "css", "log_likelihood", "aic", "forecast")}
            for rows, Y in _ok_groups(pdf):
                S = len(rows)
                W = AK.difference(Y, d)
                beta = np.tile(np.asarray(([c] if c is not None else []) + list(phi) + list(theta), dtype=np.float64), (S, 1))
                css, mm, ll, a = AK.evaluate(W, beta, p, q, c is not None)
                E = AK.residuals(W, np.full(S, c or 0.0), np.tile(phi, (S, 1)), np.tile(theta, (S, 1)))
                fc = AK.forecast(Y, d, np.full(S, c or 0.0), np.tile(phi, (S, 1)), np.tile(theta, (S, 1)), horizon)
                for j, i in enumerate(rows):
                    cols["w"][i] = W[j].tolist()
                    cols["e"][i] = E[j].tolist()
                    cols["m"][i] = mm
                    cols["css"][i] = float(css[j])
                    cols["log_likelihood"][i] = None if np.isnan(ll[j]) else float(ll[j])
                    cols["aic"][i] = None if np.isnan(a[j]) else float(a[j])
                    cols["forecast"][i] = fc[j].tolist()
            for c_, v in cols.items():
                out[c_] = v
            frame = pd.DataFrame(out)
            frame["m"] = frame["m"].astype("Int32")
            yield frame

    return apply


def fixed_models(
    packed: DataFrame,
    keys: Sequence[str],
    order: tuple[int, int, int],
    intercept: float | None,
    ar: Sequence[float],
    ma: Sequence[float],
    horizon: int = 31,
    partitions: int | None = None,
) -> DataFrame:
    """Residuals, CSS likelihood, AIC and forecasts under a given model.

    ``intercept=None`` means no intercept is fitted (it counts as 0 and not
    as a parameter). Output per key: ``w`` (differenced series), ``e``
    (residuals from ``t = p``), ``m``, ``css``, ``log_likelihood``, ``aic``,
    ``forecast``.
    """
    p, d, q = order
    if len(ar) != p or len(ma) != q or min(order) < 0:
        raise ValueError("coefficients do not match the order")
    horizon = _check_horizon(horizon)
    schema = T.StructType(
        [packed.schema[k] for k in keys]
        + [
            T.StructField("status", T.StringType()),
            T.StructField("w", _ARR),
            T.StructField("e", _ARR),
            T.StructField("m", T.IntegerType()),
            T.StructField("css", T.DoubleType()),
            T.StructField("log_likelihood", T.DoubleType()),
            T.StructField("aic", T.DoubleType()),
            T.StructField("forecast", _ARR),
        ]
    )
    source = _model_input(packed, keys, partitions)
    return source.mapInPandas(_fixed_fn(list(keys), order, intercept, list(ar), list(ma), horizon), schema)


def _kpss_fn(keys):
    def apply(batches):
        for pdf in batches:
            m = len(pdf)
            out = {k: pdf[k] for k in keys}
            cols = {c: [None] * m for c in ("d", "kpss0", "kpss1", "kpss2")}
            for rows, Y in _ok_groups(pdf):
                d, stats = AK.differencing_order(Y)
                for j, i in enumerate(rows):
                    cols["d"][i] = int(d[j])
                    for k in range(3):
                        cols[f"kpss{k}"][i] = None if np.isnan(stats[j, k]) else float(stats[j, k])
            for c, v in cols.items():
                out[c] = v
            frame = pd.DataFrame(out)
            frame["d"] = frame["d"].astype("Int32")
            yield frame.loc[pdf["status"].to_numpy() == "ok"]

    return apply


def differencing(packed: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """KPSS statistics for d = 0, 1, 2 and the chosen ``d`` per ``ok`` key."""
    schema = T.StructType(
        [packed.schema[k] for k in keys]
        + [T.StructField("d", T.IntegerType())]
        + [T.StructField(f"kpss{k}", T.DoubleType()) for k in range(3)]
    )
    source = _model_input(packed, keys, partitions)
    return source.mapInPandas(_kpss_fn(list(keys)), schema)


def ar1_drift_forecast(last: F.Column, last_w: F.Column, c: F.Column, phi: F.Column, horizon: int) -> F.Column:
    """Array of ``y[n-1+h]`` for ``w[t] = c + φ w[t-1]`` continued from ``last_w``.

    Evaluated in the JVM as a fold over the horizon.
    """
    init = F.struct(last_w.alias("w"), F.lit(0.0).alias("s"), F.array().cast(_ARR).alias("out"))

    def step(acc, _h):
        w = c + phi * acc["w"]
        s = acc["s"] + w
        return F.struct(w.alias("w"), s.alias("s"), F.concat(acc["out"], F.array(last + s)).alias("out"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step, lambda acc: acc["out"])
