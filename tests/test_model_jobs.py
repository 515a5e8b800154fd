"""Model jobs against the definitions they implement, on small real tables."""

import numpy as np
import pandas as pd
from daycast.operators import hw_kernel as K
from daycast.plans import decomposition, holt_winters
from daycast.plans.prepare import standard_packed


def _series(spark, data_dir, model_type):
    p = standard_packed(spark, data_dir, model_type).where("status = 'ok'").toPandas()
    return {k: np.asarray(v, dtype=float) for k, v in zip(p.key, p["values"])}


def test_initial_state_matches_kernel(spark, sf001):
    state = decomposition.hw_initial_state(spark, sf001).toPandas()
    for mt in ("additive", "multiplicative"):
        series = _series(spark, sf001, mt)
        part = state[state.model_type == mt]
        assert set(part.key) == set(series)
        for row in part.itertuples():
            L, B, S = K.initial_state(series[row.key][None, :], 7, mt == "multiplicative")
            assert np.isclose(row.level, L[0], rtol=1e-9, atol=1e-9)
            assert np.isclose(row.trend, B[0], rtol=1e-9, atol=1e-9)
            assert np.allclose(row.season, S[0], rtol=1e-9, atol=1e-9)


def test_fit_checks(spark, sf001):
    fit = holt_winters.hw_fit(spark, sf001).toPandas().set_index("key")
    grid = holt_winters.hw_grid_search(spark, sf001).toPandas().set_index("key")
    series = _series(spark, sf001, "multiplicative")
    assert set(fit.index) == set(series)
    for key, y in series.items():
        r = fit.loc[key]
        assert 0 <= r.alpha <= 1 and 0 <= r.beta <= 1 and 0 <= r.gamma <= 1
        again = K.run(y[None, :], [r.alpha], [r.beta], [r.gamma], 7, True)["sse"][0]
        assert np.isclose(again, r.sse, rtol=1e-7)
        start = K.run(y[None, :], [0.3], [0.1], [0.1], 7, True)["sse"][0]
        assert r.sse <= start * (1 + 1e-9) and r.sse <= grid.loc[key].sse * (1 + 1e-9)


def test_forecast_shapes(spark, sf0001):
    fc = holt_winters.hw_forecast(spark, sf0001).toPandas()
    flat = holt_winters.flatten_forecast(spark, sf0001).toPandas()
    assert len(fc) == len(flat) and (fc.groupby("key", dropna=False).step.apply(sorted).map(lambda s: s == list(range(1, 32)))).all()
    m = fc.merge(flat, on=["key", "step"])
    assert (m.forecast_x == m.forecast_y).all()
    assert str(fc.day.min()) == "2018-07-01" and str(fc.day.max()) == "2018-07-31"


def test_hierarchy_gap(spark, sf0001):
    out = holt_winters.hierarchy_coherence(spark, sf0001).toPandas()
    assert len(out) == 31
    assert out.notna().all(axis=None)
    assert np.allclose(out.gap, out.total - out.sum_of_keys)


def test_additive_predict_checks(spark, sf0001):
    from tests.test_properties import scalar_holt_winters

    out = holt_winters.additive_holt_winters_predict(spark, sf0001).toPandas().fillna({"key": "<null>"})
    series = {("<null>" if k is None else k): v for k, v in _series(spark, sf0001, "additive").items()}
    assert set(out.key) == set(series)
    for key, y in series.items():
        rows = out[out.key == key].sort_values("step")
        a, b, g, sse = rows.iloc[0][["alpha", "beta", "gamma", "sse"]]
        want_sse, fc = scalar_holt_winters(list(y), 7, False, a, b, g, 31)
        assert np.isclose(sse, want_sse, rtol=1e-7)
        assert np.allclose(rows.forecast, fc, rtol=1e-7, atol=1e-6)
        start, _ = scalar_holt_winters(list(y), 7, False, 0.3, 0.1, 0.1, 1)
        assert sse <= start * (1 + 1e-9)
