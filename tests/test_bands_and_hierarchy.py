"""Forecast ranges against a plain loop, reconciled forecasts against a dense solver."""

import numpy as np
import pytest
from daycast.operators.reconcile import reconcile
from daycast.plans.hierarchy import reconciled_forecast


def test_reconciled_values_are_the_least_squares_solution(spark):
    rng = np.random.default_rng(2)
    groups = {None: 3, "a": 1, "b": 4}
    leaves = [(g, None if g is None and i == 0 else i, 1, rng.normal(10, 5), rng.uniform(0.1, 9)) for g, n in groups.items() for i in range(n)]
    middle = [(g, 1, rng.normal(30, 9), rng.uniform(0.1, 9)) for g in groups]
    for certain in (None, "leaf", "group"):
        if certain == "leaf":
            leaves[1] = (*leaves[1][:4], 0.0)
        if certain == "group":
            middle[2] = (*middle[2][:3], 0.0)
        frames = [
            (spark.createDataFrame([(1, 80.0, 2.5)], "step int, base double, sse double"), []),
            (spark.createDataFrame(middle, "g string, step int, base double, sse double"), ["g"]),
            (spark.createDataFrame(leaves, "g string, i int, step int, base double, sse double"), ["g", "i"]),
        ]
        top, mid, low = (f.toPandas() for f in reconcile(frames))
        low = low.assign(g=low.g.fillna("-"), i=low.i.fillna(-1)).sort_values(["g", "i"])
        mid = mid.assign(g=mid.g.fillna("-")).sort_values("g")
        sums = np.vstack([np.ones(len(low)), *[(low.g == g).to_numpy() for g in mid.g], np.eye(len(low))]).astype(float)
        base, weight = np.r_[top.base, mid.base, low.base], 1 / np.sqrt(np.maximum(np.r_[top.sse, mid.sse, low.sse], 1e-12))
        want = sums @ np.linalg.lstsq(sums * weight[:, None], base * weight, rcond=None)[0]
        assert np.allclose(np.r_[top.reconciled, mid.reconciled, low.reconciled], want, atol=1e-4)


def test_forecasts_of_the_hierarchy_add_up(spark, sf0001):
    got = reconciled_forecast(spark, sf0001).toPandas()
    by = got.groupby(["level", "step"]).reconciled.sum().unstack("level")
    assert len(by) == 31 and np.allclose(by["pair"], by["total"], rtol=1e-9) and np.allclose(by["chapter"], by["total"], rtol=1e-9)
    pairs = got[got.level == "pair"].groupby(["chapter", "step"], dropna=False).reconciled.sum()
    chapters = got[got.level == "chapter"].groupby(["chapter", "step"], dropna=False).reconciled.sum()
    assert np.allclose(pairs, chapters.loc[pairs.index], rtol=1e-9)
