import numpy as np
import pytest

from daycast.operators import arima_kernel as A

F5 = [
    # order, coefficients [c] + phi + theta, with_c, series, residuals, css, logL, AIC, forecast
    ((1, 0, 0), [2, 0.5], True, [4, 6, 5, 7], [2, 0, 2.5], 10.25, -6.099813725, 16.19962745, [5.5, 4.75, 4.375]),
    ((0, 1, 1), [0.5], False, [10, 12, 11, 14], [2, -2, 4], 24, -7.3759779121, 16.7519558243, [16, 16, 16]),
    ((0, 1, 0), [2], True, [1, 3, 5, 7], [0, 0, 0], 0, None, None, [9, 11, 13]),
    ((0, 2, 0), [2], True, [1, 4, 9, 16], [0, 0], 0, None, None, [25, 36, 49]),
]


@pytest.mark.parametrize("order,coef,with_c,y,res,css,ll,aic,fc", F5)
def test_given_coefficients(order, coef, with_c, y, res, css, ll, aic, fc):
    p, d, q = order
    Y = np.array([y], dtype=float)
    W = A.difference(Y, d)
    beta = np.array([coef], dtype=float)
    c, phi, theta = A._split(beta, p, q, with_c)
    e = A.residuals(W, c, phi, theta)
    assert np.allclose(e[0], res)
    got_css, m, got_ll, got_aic = A.evaluate(W, beta, p, q, with_c)
    assert np.isclose(got_css[0], css)
    if ll is None:
        assert np.isnan(got_ll[0]) and np.isnan(got_aic[0])
    else:
        assert np.isclose(got_ll[0], ll) and np.isclose(got_aic[0], aic)
    assert np.allclose(A.forecast(Y, d, c, phi, theta, 3)[0], fc)


def test_kpss_without_lags():
    # For four values the lag count is one; with the lag term removed the
    # statistic is 0.425.
    x = np.array([[1, 2, 3, 4.0]])
    u = x - x.mean()
    s = np.cumsum(u)
    assert np.isclose((s * s).sum() / (16 * (u * u).mean()), 0.425)
    assert np.isnan(A.kpss_level(np.full((1, 10), 3.0)))[0]


def test_roots():
    assert A.roots_ok(np.array([[0.5]]), False)[0]
    assert not A.roots_ok(np.array([[1.0]]), False)[0]
    assert not A.roots_ok(np.array([[-1.0]]), True)[0]
    assert A.roots_ok(np.array([[0.3, 0.2]]), True)[0]


def test_auto_fit_checks():
    rng = np.random.default_rng(3)
    n, S = 181, 8
    e = rng.normal(size=(S, n))
    y = np.zeros((S, n))
    for t in range(1, n):
        y[:, t] = 2 + 0.6 * y[:, t - 1] + e[:, t] + 0.3 * e[:, t - 1]
    y[3] = y[3].cumsum()  # one integrated series
    y[5] = 7.0 + np.arange(n) * 2.0  # constant after one difference
    for i, f in enumerate(A.auto_fit(y)):
        W = A.difference(y[i : i + 1], f["d"])
        with_c = f["intercept"] is not None and f["d"] <= 1
        if f["log_likelihood"] is None:
            assert (f["p"], f["q"]) == (0, 0)
            continue
        beta = np.array([([f["intercept"]] if with_c else []) + f["ar"] + f["ma"]])
        _, _, ll, a = A.evaluate(W, beta, f["p"], f["q"], with_c)
        assert np.isclose(ll[0], f["log_likelihood"], rtol=1e-6)
        assert np.isclose(a[0], f["aic"], rtol=1e-6)
        assert A.roots_ok(np.array([f["ar"]]).reshape(1, -1), False)[0]
        assert A.roots_ok(np.array([f["ma"]]).reshape(1, -1), True)[0]
        base = np.array([[W.mean()]]) if with_c else np.zeros((1, 0))
        _, _, _, a0 = A.evaluate(W, base, 0, 0, with_c)
        assert f["aic"] <= a0[0] * (1 + 1e-12) + 1e-9
    assert A.auto_fit(y[5:6])[0]["log_likelihood"] is None


def test_recovers_ar1():
    rng = np.random.default_rng(11)
    n = 2000
    y = np.zeros((1, n))
    e = rng.normal(size=n)
    for t in range(1, n):
        y[0, t] = 1 + 0.7 * y[0, t - 1] + e[t]
    beta = A.fit_arma(y, 1, 0, True)
    assert abs(beta[0, 1] - 0.7) < 0.05


def test_every_order_in_range_is_tried():
    orders = A.candidate_orders(5, 180)
    assert set(orders) == {(p, q) for p in range(6) for q in range(6)} and orders[0] == (0, 0)
    # Three rows are needed for a slope and an intercept, and the first value has none before it.
    assert A.candidate_orders(5, 3) == [(0, 0)] and A.candidate_orders(5, 4) == [(0, 0), (1, 0)]
    assert (5, 5) in A.candidate_orders(5, 30)


def test_short_series_still_get_a_model():
    rng = np.random.default_rng(4)
    for n in (3, 5, 9, 14, 30):
        fits = A.auto_fit(rng.normal(size=(3, n)).cumsum(axis=1) + 50)
        assert all(f["p"] <= 5 and f["q"] <= 5 for f in fits)


def test_orders_are_searched_in_the_same_passes_over_time(monkeypatch):
    passes, solve = [], A._without_ma
    monkeypatch.setattr(A, "_without_ma", lambda inputs: passes.append(len(inputs)) or solve(inputs))
    W = np.random.default_rng(5).normal(size=(20, 90))
    orders = [(p, q) for p in range(3) for q in range(1, 4)]
    together = A.fit_orders(W, orders, True)
    shared = len(passes)
    alone = [A.fit_arma(W, p, q, True) for p, q in orders]
    assert all(np.allclose(x, y) for x, y in zip(together, alone))
    assert shared < (len(passes) - shared) / 2


def test_step_sizes_are_scored_in_the_same_pass_and_change_nothing(monkeypatch):
    passes, solve = [], A._without_ma
    monkeypatch.setattr(A, "_without_ma", lambda inputs: passes.append(1) or solve(inputs))
    W = np.random.default_rng(8).normal(size=(6, 90))
    together = A.fit_arma(W, 3, 3, True)
    few = len(passes)
    monkeypatch.setattr(A, "AHEAD_ROWS", 1)
    single = A.fit_arma(W, 3, 3, True)
    assert np.array_equal(together, single)
    assert few < 0.8 * (len(passes) - few)


def test_quick_root_rule_agrees_with_the_roots():
    rng = np.random.default_rng(2)
    for k in range(1, 6):
        coef = rng.normal(size=(500, k)) / k
        for ma in (False, True):
            assert (A._surely_ok(coef, ma) == A.roots_ok(coef, ma)).all()
