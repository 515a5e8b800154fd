"""Jobs against direct evaluations of their definitions."""

import math

import numpy as np
import pandas as pd

from daycast.plans import  daily, holt_winters
from daycast.plans.prepare import standard_packed
from tests.test_properties import scalar_holt_winters


def _series(spark, data_dir, model_type):
    p = standard_packed(spark, data_dir, model_type).where("status = 'ok'").toPandas()
    return {k: [float(v) for v in vals] for k, vals in zip(p.key, p["values"])}


def test_grid_search_by_enumeration(spark, sf0001):
    got = holt_winters.hw_grid_search(spark, sf0001).toPandas()
    series = _series(spark, sf0001, "multiplicative")
    grid = [k / 10 for k in range(1, 10)]
    for row in got.head(3).itertuples():
        y = series[row.key]
        best = None
        for a in grid:
            for b in grid:
                for g in grid:
                    sse, _ = scalar_holt_winters(y, 7, True, a, b, g, 1)
                    sse = sse if math.isfinite(sse) else math.inf
                    if best is None or sse < best[0] * (1 - 1e-12):
                        best = (sse, a, b, g)
        assert (row.alpha, row.beta, row.gamma) == best[1:]
        assert math.isclose(row.sse, best[0], rel_tol=1e-9)


def _kpss(x):
    x = np.asarray(x, dtype=float)
    n = len(x)
    if x.max() == x.min():
        return None
    lags = int(math.floor(4 * (n / 100) ** 0.25))
    u = x - x.mean()
    s = np.cumsum(u)
    s2 = (u @ u) / n
    for k in range(1, lags + 1):
        s2 += (2 / n) * (1 - k / (lags + 1)) * (u[k:] @ u[:-k])
    return (s @ s) / (n * n * s2)
