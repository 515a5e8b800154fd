"""Property tests: brute-force evaluations and invariances."""

import datetime as dt
import math

import numpy as np
from hypothesis import HealthCheck, given, settings, strategies as st

from daycast.functions.calendar import Calendar
from daycast.operators import hw_kernel as K
from daycast.operators import series as S
from daycast.operators.fill import fill

values = st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False).map(lambda v: round(v, 3)))
series_lists = st.lists(st.lists(values, min_size=1, max_size=25), min_size=1, max_size=6)


def brute_fill(ys, method, hold):
    obs = [(t, v) for t, v in enumerate(ys) if v is not None]
    out = []
    for t, v in enumerate(ys):
        if v is not None:
            out.append(v)
            continue
        prev = [(t0, v0) for t0, v0 in obs if t0 < t]
        nxt = [(t1, v1) for t1, v1 in obs if t1 > t]
        p = prev[-1] if prev else None
        n = nxt[0] if nxt else None
        if hold and p is None and n is not None:
            out.append(n[1])
        elif hold and n is None and p is not None:
            out.append(p[1])
        elif method == "linear":
            out.append(p[1] + (n[1] - p[1]) * (t - p[0]) / (n[0] - p[0]) if p and n else None)
        elif method == "nearest":
            if p and n:
                out.append(p[1] if t - p[0] <= n[0] - t else n[1])
            else:
                out.append(p[1] if p else (n[1] if n else None))
        elif method == "next":
            out.append(n[1] if n else None)
        else:
            out.append(p[1] if p else None)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series_lists, st.sampled_from(["linear", "nearest", "next", "previous"]), st.booleans())
def test_fill_matches_brute_force(spark, batch, method, hold):
    rows = []
    for i, ys in enumerate(batch):
        key = None if i == 0 else f"k{i}"
        rows += [(key, t, v) for t, v in enumerate(ys)]
    long = spark.createDataFrame(rows, "key string, t int, value double")
    got = {}
    for r in fill(long, ["key"], method, hold_edges=hold).collect():
        got[(r.key, r.t)] = r.filled
    for i, ys in enumerate(batch):
        key = None if i == 0 else f"k{i}"
        for t, want in enumerate(brute_fill(ys, method, hold)):
            have = got[(key, t)]
            if want is None:
                assert have is None
            else:
                assert math.isclose(have, want, rel_tol=1e-12, abs_tol=1e-9)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 9 * 24 - 1), values), min_size=1, max_size=60), st.integers(1, 7))
def test_alignment_ignores_order_and_partitioning(spark, obs, parts):
    start = dt.datetime(2018, 1, 1)
    rows = [(k, start + dt.timedelta(hours=h), v) for k, h, v in obs]
    cal = Calendar.daily("2018-01-01", "2018-01-07")
    df = spark.createDataFrame(rows, "key string, ts timestamp_ntz, value double")
    a = {(r.key, r.t): r.value for r in S.align(df, cal, ["key"]).collect()}
    shuffled = spark.createDataFrame(list(reversed(rows)), "key string, ts timestamp_ntz, value double").repartition(parts)
    b = {(r.key, r.t): r.value for r in S.align(shuffled, cal, ["key"]).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or math.isclose(a[k], b[k], rel_tol=1e-12, abs_tol=1e-9)
    # Brute force: the sum of non-null values per key and day inside the window.
    want = {}
    for k, ts, v in rows:
        if ts >= cal.stop:
            continue
        t = (ts.date() - start.date()).days
        want.setdefault((k, t), None)
        if v is not None:
            want[(k, t)] = (want[(k, t)] or 0.0) + v
    for (k, t), v in want.items():
        assert (a[(k, t)] is None) == (v is None)
        if v is not None:
            assert math.isclose(a[(k, t)], v, rel_tol=1e-9, abs_tol=1e-6)


def scalar_holt_winters(y, p, mult, alpha, beta, gamma, horizon):
    """A plain transcription of the recurrence, one value at a time."""
    if p % 2:
        w = [1.0 / p] * p
    else:
        w = [0.5 / p] + [1.0 / p] * (p - 1) + [0.5 / p]
    r = p // 2
    M = 2 * p - len(w) + 1
    m = [sum(w[k] * y[j + k] for k in range(len(w))) for j in range(M)]
    figs = {}
    for j in range(M):
        t = r + j
        d = y[t] / m[j] if mult else y[t] - m[j]
        figs.setdefault(t % p, []).append(d)
    fig = [sum(figs[j]) / len(figs[j]) for j in range(p)]
    mean = sum(fig) / p
    season = [f / mean if mult else f - mean for f in fig]
    xs = list(range(1, M + 1))
    xbar = sum(xs) / M
    mbar = sum(m) / M
    B = sum((x - xbar) * (v - mbar) for x, v in zip(xs, m)) / sum((x - xbar) ** 2 for x in xs)
    L = mbar - B * xbar
    sse = 0.0
    for t in range(p, len(y)):
        s_old = season[t - p]
        fitted = (L + B) * s_old if mult else (L + B) + s_old
        L_new = alpha * (y[t] / s_old if mult else y[t] - s_old) + (1 - alpha) * (L + B)
        B = beta * (L_new - L) + (1 - beta) * B
        season.append(gamma * (y[t] / L_new if mult else y[t] - L_new) + (1 - gamma) * s_old)
        L = L_new
        sse += (y[t] - fitted) ** 2
    n = len(y)
    fc = [(L + h * B) * season[n - p + (h - 1) % p] if mult else (L + h * B) + season[n - p + (h - 1) % p] for h in range(1, horizon + 1)]
    return sse, fc


@settings(max_examples=40, deadline=None)
@given(
    st.integers(2, 9),
    st.booleans(),
    st.tuples(st.floats(0, 1), st.floats(0, 1), st.floats(0, 1)),
    st.data(),
)
def test_kernel_matches_scalar_recurrence(p, mult, params, data):
    n = data.draw(st.integers(2 * p, 4 * p + 5))
    y = data.draw(st.lists(st.floats(1, 1000), min_size=n, max_size=n))
    sse, fc = scalar_holt_winters(y, p, mult, *params, 5)
    r = K.run(np.array([y]), [params[0]], [params[1]], [params[2]], p, mult, 5)
    assert math.isclose(r["sse"][0], sse, rel_tol=1e-9, abs_tol=1e-9) or not math.isfinite(sse)
    assert np.allclose(r["forecast"][0], fc, rtol=1e-9, atol=1e-9) or not all(map(math.isfinite, fc))
