"""ARIMA arithmetic on batches of equal-length series (NumPy).

Notation: ``w`` is ``y`` differenced ``d`` times (length ``N``) and

    w[t] = c + Σ φ_i w[t-i] + Σ θ_j e[t-j] + e[t].

Residuals start at ``t = p`` with earlier ones taken as 0, so there are
``m = N - p``. With ``CSS = Σ e²``:

    logL = -(m/2) (ln(2π CSS / m) + 1)     (undefined when CSS = 0)
    AIC  = -2 logL + 2 (p + q + [c is fitted])

The differencing order is the smallest ``d`` in 0, 1, 2 whose level KPSS
statistic is below 0.463 (5%), with a Bartlett window of
``floor(4 (N/100)^0.25)`` lags. All orders with ``p, q ≤ 5`` are
searched; pure AR models are ordinary least squares, models with MA
terms start from Hannan-Rissanen and are refined by damped Gauss-Newton on
the CSS. Every accepted model has all AR and MA roots of modulus 1.001 or
more.
"""

from __future__ import annotations

import math

import numpy as np

KPSS_CRITICAL = 0.463
MAX_ORDER = 5
ROOT_MIN = 1.001
#: Rows that pass the time loop together, so that they stay in the processor's cache.
BLOCK_ROWS = 1 << 12
#: Sizes of a search step that are tried, each half of the one before.
STEP_SIZES = 8
#: Rows of one order that score several step sizes in the same pass.
AHEAD_ROWS = 64


def difference(Y: np.ndarray, d: int) -> np.ndarray:
    W = np.asarray(Y, dtype=np.float64)
    for _ in range(d):
        W = W[:, 1:] - W[:, :-1]
    return W


def kpss_level(X: np.ndarray) -> np.ndarray:
    """Level KPSS statistic per row; NaN for a constant row."""
    X = np.asarray(X, dtype=np.float64)
    S, N = X.shape
    lags = int(math.floor(4.0 * (N / 100.0) ** 0.25))
    u = X - X.mean(axis=1, keepdims=True)
    partial = np.cumsum(u, axis=1)
    s2 = (u * u).sum(axis=1) / N
    for s in range(1, min(lags, N - 1) + 1):
        s2 = s2 + (2.0 / N) * (1.0 - s / (lags + 1.0)) * (u[:, s:] * u[:, :-s]).sum(axis=1)
    with np.errstate(all="ignore"):
        stat = (partial * partial).sum(axis=1) / (N * N * s2)
    constant = X.max(axis=1) == X.min(axis=1)
    return np.where(constant, np.nan, stat)


def differencing_order(Y: np.ndarray):
    """``d`` and the three statistics per row (NaN = constant, which passes)."""
    stats = []
    for d in range(3):
        stats.append(kpss_level(difference(Y, d)))
    stats = np.stack(stats, axis=1)
    passes = np.isnan(stats) | (stats < KPSS_CRITICAL)
    d = np.where(passes[:, 0], 0, np.where(passes[:, 1], 1, 2))
    return d, stats


def _ar_part(W: np.ndarray, c, phi: np.ndarray) -> np.ndarray:
    """``w[t] - c - Σ φ_i w[t-i]`` for ``t = p..N-1``, each row with its own coefficients."""
    p, N = phi.shape[1], W.shape[1]
    u = W[:, p:] - c[:, None]
    for i in range(p):
        u -= phi[:, i : i + 1] * W[:, p - 1 - i : N - 1 - i]
    return u


def _without_ma(inputs):
    """Solve ``e[t] = u[t] - Σ θ_j e[t-j]`` for every ``(u, theta)`` of ``inputs``.

    All rows of all inputs take part in one pass over time, so the time loop
    costs the same for one model order as for many.
    """
    order = sorted(range(len(inputs)), key=lambda i: -inputs[i][1].shape[1])
    ends = np.cumsum([0] + [len(inputs[i][0]) for i in order])
    steps, q = max(u.shape[1] for u, _ in inputs), inputs[order[0]][1].shape[1]
    # Before the first residual lie q zeros; the oldest term comes first, as in E.
    E, theta, wide = np.zeros((q + steps, ends[-1])), np.zeros((q, ends[-1])), np.zeros(ends[-1], dtype=int)
    for i, lo, hi in zip(order, ends, ends[1:]):
        u, own = inputs[i]
        E[q : q + u.shape[1], lo:hi] = u.T
        theta[q - own.shape[1] :, lo:hi] = own.T[::-1]
        wide[lo:hi] = own.shape[1]
    with np.errstate(all="ignore"):
        for lo in range(0, E.shape[1], BLOCK_ROWS):
            hi = min(lo + BLOCK_ROWS, E.shape[1])
            # Inputs with more terms come first, so a block's first row has the most.
            k = wide[lo]
            block, terms = E[q - k :, lo:hi], theta[q - k :, lo:hi]
            room = np.empty((k + 1, hi - lo))
            first, products = room[0], room[:0:-1]
            for t in range(k + 1, k + steps):
                now = block[t]
                np.copyto(first, now)
                np.multiply(terms, block[t - k : t], out=products)
                np.subtract.reduce(room, axis=0, out=now)
    out = [None] * len(inputs)
    for i, lo, hi in zip(order, ends, ends[1:]):
        out[i] = np.ascontiguousarray(E[q : q + inputs[i][0].shape[1], lo:hi].T)
    return out


def residuals(W: np.ndarray, c, phi, theta) -> np.ndarray:
    """CSS residuals ``e[p..N-1]`` for each row's own coefficients.

    ``W`` is ``(K, N)``; ``c`` ``(K,)``; ``phi`` ``(K, p)``; ``theta``
    ``(K, q)``. Returns ``(K, N - p)``. The AR part is computed for all
    steps at once; only the MA part is a recursion over time.
    """
    W = np.asarray(W, dtype=np.float64)
    K = len(W)
    phi = np.asarray(phi, dtype=np.float64).reshape(K, -1)
    theta = np.asarray(theta, dtype=np.float64).reshape(K, -1)
    c = np.broadcast_to(np.asarray(c, dtype=np.float64), (K,))
    with np.errstate(all="ignore"):
        u = _ar_part(W, c, phi)
    return _without_ma([(u, theta)])[0] if theta.shape[1] else u


def log_likelihood(css: np.ndarray, m: int) -> np.ndarray:
    with np.errstate(all="ignore"):
        ll = -(m / 2.0) * (np.log(2.0 * math.pi * css / m) + 1.0)
    return np.where(css > 0, ll, np.nan)


def aic(ll: np.ndarray, n_params: int) -> np.ndarray:
    return -2.0 * ll + 2.0 * n_params


def roots_ok(coef: np.ndarray, ma: bool) -> np.ndarray:
    """Rows whose polynomial has all roots of modulus >= 1.001.

    AR: ``1 - Σ φ_i z^i``; MA: ``1 + Σ θ_j z^j``. Root moduli are the
    reciprocals of the companion matrix eigenvalues.
    """
    coef = np.asarray(coef, dtype=np.float64)
    K, k = coef.shape
    if k == 0:
        return np.ones(K, dtype=bool)
    a = -coef if ma else coef
    finite = np.isfinite(a).all(axis=1)
    a = np.where(finite[:, None], a, 0.0)
    comp = np.zeros((K, k, k))
    comp[:, 0, :] = a
    for i in range(1, k):
        comp[:, i, i - 1] = 1.0
    lam = np.abs(np.linalg.eigvals(comp)).max(axis=1)
    # A small margin keeps accepted roots clear of the limit after rounding.
    return finite & (lam * (ROOT_MIN * (1.0 + 1e-9)) <= 1.0)


def _surely_ok(coef: np.ndarray, ma: bool) -> np.ndarray:
    """The rule of :func:`roots_ok` without computing roots.

    With coefficients scaled by the least modulus, all roots lie outside the unit
    circle exactly if every partial autocorrelation is below 1 in size.
    """
    k = coef.shape[1]
    a = (-coef if ma else coef) * (ROOT_MIN * (1.0 + 1e-9)) ** np.arange(1, k + 1)
    ok = np.isfinite(a).all(axis=1)
    with np.errstate(all="ignore"):
        for i in range(k - 1, -1, -1):
            last = a[:, i : i + 1]
            ok &= np.abs(last[:, 0]) < 1.0
            a = (a[:, :i] + last * a[:, :i][:, ::-1]) / (1.0 - last * last)
    return ok


def _lagged(W, p, start):
    """Design columns ``w[t-1..t-p]`` for ``t = start..N-1``."""
    N = W.shape[1]
    return [W[:, start - 1 - i : N - 1 - i] for i in range(p)]


def _ols(cols, target, with_c):
    """Batched least squares of ``target`` on ``cols`` (+ intercept)."""
    S, m = target.shape
    X = list(cols)
    if with_c:
        X = [np.ones((S, m))] + X
    if not X:
        return np.zeros((S, 0))
    X = np.stack(X, axis=2)
    XtX = np.einsum("smi,smj->sij", X, X)
    Xty = np.einsum("smi,sm->si", X, target)
    k = X.shape[2]
    XtX = XtX + 1e-12 * np.eye(k)[None] * np.maximum(np.trace(XtX, axis1=1, axis2=2), 1.0)[:, None, None] / k
    with np.errstate(all="ignore"):
        try:
            return np.linalg.solve(XtX, Xty[:, :, None])[:, :, 0]
        except np.linalg.LinAlgError:
            out = np.full((S, k), np.nan)
            for s in range(S):
                out[s] = np.linalg.lstsq(X[s], target[s], rcond=None)[0]
            return out


def _split(beta, p, q, with_c):
    S = beta.shape[0]
    o = 1 if with_c else 0
    c = beta[:, 0] if with_c else np.zeros(S)
    return c, beta[:, o : o + p], beta[:, o + p : o + p + q]


def _css(W, beta, p, q, with_c):
    c, phi, theta = _split(beta, p, q, with_c)
    e = residuals(W, c, phi, theta)
    with np.errstate(all="ignore"):
        return (e * e).sum(axis=1)


def _valid(beta, p, q, with_c, roots=roots_ok):
    _, phi, theta = _split(beta, p, q, with_c)
    return roots(phi, False) & roots(theta, True) & np.isfinite(beta).all(axis=1)


def fit_arma(W: np.ndarray, p: int, q: int, with_c: bool, iterations: int = 60):
    """Coefficients ``(S, k)`` = ``[c,] φ..., θ...`` minimising CSS per row."""
    return fit_orders(W, [(p, q)], with_c, iterations)[0]


def fit_orders(W: np.ndarray, orders, with_c: bool, iterations: int = 60):
    """The coefficients of :func:`fit_arma` for each ``(p, q)`` of ``orders``.

    The searches of all orders go forward together: what each of them needs next
    is computed in one pass over time.
    """
    W = np.asarray(W, dtype=np.float64)
    out = [None] * len(orders)
    searches = {i: _search(W, p, q, with_c, iterations) for i, (p, q) in enumerate(orders)}
    answers = dict.fromkeys(searches)
    while searches:
        needed = {}
        for i, search in list(searches.items()):
            try:
                needed[i] = search.send(answers.pop(i))
            except StopIteration as end:
                out[i] = end.value
                del searches[i]
        if needed:
            answers = dict(zip(needed, _without_ma(list(needed.values()))))
    return out


def _search(W, p, q, with_c, iterations):
    """Fit one order; yields inputs of :func:`_without_ma` and is sent their results."""
    S, N = W.shape
    if p == 0 and q == 0:
        return W.mean(axis=1, keepdims=True) if with_c else np.zeros((S, 0))
    if q == 0:
        return _ols(_lagged(W, p, p), W[:, p:], with_c)
    # Hannan-Rissanen start: residuals of a long AR, then regress on lags of
    # both the series and those residuals.
    long_p = min(max(p + q + 2, 8), max(1, (N - 1) // 4))
    ar = _ols(_lagged(W, long_p, long_p), W[:, long_p:], True)
    e_hat = np.zeros_like(W)
    e_hat[:, long_p:] = residuals(W, ar[:, 0], ar[:, 1:], np.zeros((S, 0)))
    start = max(long_p, p) + q
    cols = _lagged(W, p, start) + [e_hat[:, start - 1 - j : N - 1 - j] for j in range(q)]
    beta = _ols(cols, W[:, start:], with_c)
    ok = _valid(beta, p, q, with_c)
    # Fall back to the pure AR part (or zeros) where the start is not invertible.
    if not ok.all():
        alt = np.zeros_like(beta)
        if with_c:
            alt[:, 0] = W.mean(axis=1)
        beta = np.where(ok[:, None], beta, alt)

    def inputs(rows, coefficients):
        c, phi, theta = _split(coefficients, p, q, with_c)
        with np.errstate(all="ignore"):
            return _ar_part(W[rows], c, phi), theta

    e = yield inputs(slice(None), beta)
    with np.errstate(all="ignore"):
        css = (e * e).sum(axis=1)
    k, m = beta.shape[1], N - p
    linear = k - q
    active = np.isfinite(css)
    for _ in range(iterations):
        if not active.any():
            break
        rows = np.nonzero(active)[0]
        b, R = beta[rows], len(rows)
        # The residuals' slopes obey the same recursion: by the intercept and the AR
        # terms from 1 and the lagged series, by the MA terms from the residuals.
        slopes = np.empty((R, linear + 1, m))
        if with_c:
            slopes[:, 0] = 1.0
        for i, lag in enumerate(_lagged(W, p, p)):
            slopes[:, linear - p + i] = lag[rows]
        slopes[:, linear] = e[rows]
        slopes = yield slopes.reshape(-1, m), np.repeat(b[:, k - q :], linear + 1, axis=0)
        slopes = slopes.reshape(R, linear + 1, m)
        J = np.zeros((R, k, m))
        J[:, :linear] = -slopes[:, :linear]
        for j in range(q):
            J[:, linear + j, j + 1 :] = -slopes[:, linear, : m - 1 - j]
        JtJ = J @ J.transpose(0, 2, 1)
        Jtr = (J @ e[rows][:, :, None])[:, :, 0]
        JtJ = JtJ + 1e-9 * np.eye(k)[None] * (np.trace(JtJ, axis1=1, axis2=2)[:, None, None] / k + 1e-12)
        with np.errstate(all="ignore"):
            try:
                delta = -np.linalg.solve(JtJ, Jtr[:, :, None])[:, :, 0]
            except np.linalg.LinAlgError:
                delta = -np.stack([np.linalg.lstsq(JtJ[i], Jtr[i], rcond=None)[0] for i in range(R)])
        base = css[rows]
        moved = np.zeros(R, dtype=bool)
        gain = np.zeros(R)
        tried = 0
        while tried < STEP_SIZES:
            todo = np.nonzero(~moved)[0]
            if len(todo) == 0:
                break
            # A pass over few series takes as long with more rows: it also scores the smaller steps.
            ahead = int(np.clip(AHEAD_ROWS // len(todo), 1, STEP_SIZES - tried))
            sizes = 0.5 ** np.arange(tried, tried + ahead)
            tried += ahead
            trial = (b[todo] + sizes[:, None, None] * delta[todo]).reshape(-1, k)
            at = np.tile(todo, ahead)
            valid = _valid(trial, p, q, with_c, _surely_ok)
            at, trial = at[valid], trial[valid]
            if len(at) == 0:
                continue
            t_e = yield inputs(rows[at], trial)
            with np.errstate(all="ignore"):
                t_css = (t_e * t_e).sum(axis=1)
            good = np.nonzero(np.isfinite(t_css) & (t_css < base[at]))[0]
            # Longer steps come first, and the first that helps is taken.
            hit, first = np.unique(at[good], return_index=True)
            good = good[first]
            gain[hit] = (base[hit] - t_css[good]) / np.maximum(base[hit], 1e-300)
            b[hit] = trial[good]
            base[hit] = t_css[good]
            e[rows[hit]] = t_e[good]
            moved[hit] = True
        active[rows[moved & (gain < 1e-9)]] = False
        beta[rows] = b
        css[rows] = base
        active[rows[~moved]] = False
    return beta


def evaluate(W: np.ndarray, beta: np.ndarray, p: int, q: int, with_c: bool):
    """CSS, residual count, log-likelihood and AIC for given coefficients."""
    css = _css(W, beta, p, q, with_c)
    m = W.shape[1] - p
    ll = log_likelihood(css, m)
    return css, m, ll, aic(ll, p + q + (1 if with_c else 0))


def candidate_orders(limit: int, values: int):
    """``(p, q)`` with ``p, q ≤ limit``, fewest terms first.

    Orders are left out where ``values`` are too few to estimate them: the
    regression that starts the search needs more rows than coefficients.
    """
    orders = [(p, total - p) for total in range(2 * limit + 1) for p in range(total + 1) if max(p, total - p) <= limit]
    long_p = {o: min(max(sum(o) + 2, 8), max(1, (values - 1) // 4)) for o in orders}
    return [(p, q) for p, q in orders if p + q == 0 or values - max(long_p[p, q], p) - q > p + q + 1]


def auto_fit(Y: np.ndarray, max_order: int = MAX_ORDER, chunk_values: int = 1 << 16):
    """Choose and fit an ARIMA model per row of ``Y``.

    Returns a list of dicts with ``p, d, q, intercept, ar, ma,
    log_likelihood, aic``. Candidates are ranked by an AIC computed on the
    residuals every candidate has (from ``t = max_order``), so orders with
    different residual counts compare fairly; ties go to fewer terms, then
    fewer AR terms. The reported likelihood and AIC use the model's own
    residuals; the chosen model is never worse by that AIC than
    ``(0, d, 0)`` with the mean difference as intercept (none if ``d = 2``).
    A series constant after differencing gets ``(0, d, 0)`` with that
    constant as intercept and no likelihood. Rows with at most
    ``chunk_values`` values are fitted at a time to bound memory.
    """
    Y = np.asarray(Y, dtype=np.float64)
    S = Y.shape[0]
    chunk = max(1, chunk_values // max(1, Y.shape[1]))
    if S > chunk:
        out = []
        for lo in range(0, S, chunk):
            out.extend(auto_fit(Y[lo : lo + chunk], max_order, chunk_values))
        return out
    d_all, _ = differencing_order(Y)
    out = [None] * S
    for d in (0, 1, 2):
        rows = np.nonzero(d_all == d)[0]
        if len(rows) == 0:
            continue
        W = difference(Y[rows], d)
        R, N = W.shape
        with_c = d <= 1
        constant = W.max(axis=1) == W.min(axis=1)
        orders = candidate_orders(max_order, N)
        common = max(p for p, _ in orders)
        best_sel = np.full(R, np.inf)
        best = [None] * R
        base_beta = fit_arma(W, 0, 0, with_c)
        _, _, _, base_aic = evaluate(W, base_beta, 0, 0, with_c)
        for (p, q), beta in zip(orders, fit_orders(W, orders, with_c)):
            valid = _valid(beta, p, q, with_c)
            c, phi, theta = _split(beta, p, q, with_c)
            e = residuals(W, c, phi, theta)
            k = p + q + (1 if with_c else 0)
            with np.errstate(all="ignore"):
                tail = e[:, common - p :]
                sel = aic(log_likelihood((tail * tail).sum(axis=1), N - common), k)
                css = (e * e).sum(axis=1)
            ll = log_likelihood(css, N - p)
            a = aic(ll, k)
            better = valid & np.isfinite(sel) & np.isfinite(a) & (sel < best_sel)
            for i in np.nonzero(better)[0]:
                best_sel[i] = sel[i]
                best[i] = {
                    "p": p, "d": d, "q": q,
                    "intercept": float(c[i]) if with_c else None,
                    "ar": phi[i].tolist(), "ma": theta[i].tolist(),
                    "log_likelihood": float(ll[i]), "aic": float(a[i]),
                }
        for i, r in enumerate(rows):
            chosen = best[i]
            fallback = chosen is None or (np.isfinite(base_aic[i]) and chosen["aic"] > base_aic[i])
            if constant[i]:
                chosen = {
                    "p": 0, "d": d, "q": 0, "intercept": float(W[i, 0]),
                    "ar": [], "ma": [], "log_likelihood": None, "aic": None,
                }
            elif fallback:
                _, _, ll0, a0 = evaluate(W[i : i + 1], base_beta[i : i + 1], 0, 0, with_c)
                chosen = {
                    "p": 0, "d": d, "q": 0,
                    "intercept": float(base_beta[i, 0]) if with_c else None,
                    "ar": [], "ma": [],
                    "log_likelihood": None if np.isnan(ll0[0]) else float(ll0[0]),
                    "aic": None if np.isnan(a0[0]) else float(a0[0]),
                }
            out[r] = chosen
    return out


def forecast(Y: np.ndarray, d: int, c, phi, theta, horizon: int) -> np.ndarray:
    """Future values with future errors 0, differencing undone by cumulative sums."""
    Y = np.asarray(Y, dtype=np.float64)
    S = Y.shape[0]
    W = difference(Y, d)
    phi = np.asarray(phi, dtype=np.float64).reshape(S, -1)
    theta = np.asarray(theta, dtype=np.float64).reshape(S, -1)
    c = np.broadcast_to(np.asarray(c, dtype=np.float64), (S,))
    p, q = phi.shape[1], theta.shape[1]
    N = W.shape[1]
    E = np.zeros((S, N + horizon))
    E[:, p:N] = residuals(W, c, phi, theta)
    Wx = np.concatenate([W, np.zeros((S, horizon))], axis=1)
    with np.errstate(all="ignore"):
        for h in range(horizon):
            t = N + h
            v = c.copy()
            for i in range(p):
                v = v + phi[:, i] * Wx[:, t - 1 - i]
            for j in range(q):
                v = v + theta[:, j] * E[:, t - 1 - j]
            Wx[:, t] = v
        future = Wx[:, N:]
        for k in range(d, 0, -1):
            last = difference(Y, k - 1)[:, -1]
            future = last[:, None] + np.cumsum(future, axis=1)
    return future
