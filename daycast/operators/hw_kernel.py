"""Holt-Winters arithmetic on batches of equal-length series (NumPy).

Arrays are laid out ``(series, candidates)`` so one call scores many series
and many parameter sets at once; only the loop over time is in Python.

With ``y[0..n-1]`` a series, ``p`` the period and ``⊕``/``⊖`` meaning
``+``/``-`` (additive) or ``*``/``/`` (multiplicative):

- Initial state from the first ``2p`` values: the centred moving average
  ``m`` (``p`` weights of ``1/p`` for odd ``p``; ``p+1`` weights with halved
  ends for even ``p``), the detrended values ``y ⊖ m``, their mean per phase
  (``figure``), and ``S[j] = figure[j] ⊖ mean(figure)``. ``L`` and ``B`` are
  the intercept (at ``x = 0``) and slope of the least-squares line through
  ``m[x]``, ``x = 1..M``.
- For ``t = p..n-1``::

      fitted[t] = (L + B) ⊕ S[t-p]
      L'        = α (y[t] ⊖ S[t-p]) + (1-α) (L + B)
      B'        = β (L' - L) + (1-β) B
      S[t]      = γ (y[t] ⊖ L') + (1-γ) S[t-p]

- ``SSE = Σ (y[t] - fitted[t])²`` over ``t ≥ p``;
  ``forecast[h] = (L + h B) ⊕ S[n - p + (h-1) mod p]``.
"""

from __future__ import annotations

import itertools

import numpy as np

# The parameter grid for the grid search: 0.1, 0.2, ..., 0.9 on each axis.
GRID_AXIS = np.arange(1, 10) / 10.0
START = (0.3, 0.1, 0.1)
#: Series times candidates that are scored together.
BLOCK_CELLS = 1 << 12
#: Numbers that their state may hold: longer periods have more seasons, and so smaller blocks.
BLOCK_VALUES = 1 << 16
#: Numbers of state for each series and candidate besides its seasons.
STATE_VALUES = 9
#: Steps of a search that are scored in one pass, if it has few series.
MOST_AHEAD = 4


def _kernel(p: int) -> np.ndarray:
    if p % 2:
        return np.full(p, 1.0 / p)
    k = np.full(p + 1, 1.0 / p)
    k[0] = k[-1] = 0.5 / p
    return k


def initial_state(Y: np.ndarray, p: int, multiplicative: bool):
    """Level ``(S,)``, trend ``(S,)`` and season ``(S, p)`` per series."""
    Y = np.asarray(Y, dtype=np.float64)
    S = Y.shape[0]
    kern = _kernel(p)
    K = len(kern)
    r = p // 2
    M = 2 * p - K + 1
    first = Y[:, : 2 * p]
    m = np.zeros((S, M))
    for k in range(K):
        m = m + kern[k] * first[:, k : k + M]
    with np.errstate(all="ignore"):
        obs = first[:, r : r + M]
        if multiplicative:
            det = np.where(m == 0.0, np.nan, obs / m)
        else:
            det = obs - m
        sums = np.zeros((S, p))
        counts = np.zeros((S, p))
        for j in range(M):
            ph = (r + j) % p
            ok = ~np.isnan(det[:, j])
            sums[:, ph] = sums[:, ph] + np.where(ok, det[:, j], 0.0)
            counts[:, ph] = counts[:, ph] + ok
        figure = sums / counts
        total = np.zeros(S)
        for j in range(p):
            total = total + figure[:, j]
        mean_fig = total / p
        season = figure / mean_fig[:, None] if multiplicative else figure - mean_fig[:, None]
        x = np.arange(1, M + 1, dtype=np.float64)
        xbar = (M + 1) / 2.0
        msum = np.zeros(S)
        for j in range(M):
            msum = msum + m[:, j]
        mbar = msum / M
        sxy = np.zeros(S)
        sxx = 0.0
        for j in range(M):
            sxy = sxy + (x[j] - xbar) * (m[:, j] - mbar)
            sxx = sxx + (x[j] - xbar) ** 2
        trend = sxy / sxx
        level = mbar - trend * xbar
    return level, trend, season


def _prepare(Y, p, multiplicative):
    Y = np.ascontiguousarray(Y, dtype=np.float64)
    if Y.ndim != 2 or Y.shape[1] < 2 * p:
        raise ValueError("Holt-Winters needs at least two seasons of values per series")
    return Y, initial_state(Y, p, multiplicative)


def sse_batch(Y, alpha, beta, gamma, p: int, multiplicative: bool, init=None) -> np.ndarray:
    """SSE for every series (rows of ``Y``) and every parameter column.

    ``alpha``/``beta``/``gamma`` have shape ``(S, C)``; the result too.
    Non-finite sums are returned as they are.
    """
    Y, st = _prepare(Y, p, multiplicative) if init is None else (np.asarray(Y, dtype=np.float64), init)
    A, Bt, G = (np.asarray(a, dtype=np.float64) for a in (alpha, beta, gamma))
    S, C = np.broadcast_shapes(A.shape, Bt.shape, G.shape, (Y.shape[0], 1))
    sse = np.empty((S, C))
    # A block's state stays in the processor's cache while the time loop passes over it.
    rows = max(1, min(BLOCK_CELLS, BLOCK_VALUES // (p + STATE_VALUES)) // C)
    for lo in range(0, S, rows):
        block = slice(lo, min(S, lo + rows))
        params = [a if len(a) == 1 else a[block] for a in (A, Bt, G)]
        sse[block] = _sse_block(Y[block], *params, p, multiplicative, [x[block] for x in st], C)
    return sse


def _sse_block(Y, A, Bt, G, p, multiplicative, init, candidates):
    """:func:`sse_batch` for a few series, with every intermediate result in memory that is used again."""
    level0, trend0, season0 = init
    shape = (len(Y), candidates)
    A1, B1, G1 = 1.0 - A, 1.0 - Bt, 1.0 - G
    L = np.broadcast_to(level0[:, None], shape).copy()
    B = np.broadcast_to(trend0[:, None], shape).copy()
    ring = np.broadcast_to(season0.T[:, :, None], (p, *shape)).copy()
    sse, base, err, L_new = np.zeros(shape), np.empty(shape), np.empty(shape), np.empty(shape)
    join, part = (np.multiply, np.divide) if multiplicative else (np.add, np.subtract)
    add, subtract, multiply = np.add, np.subtract, np.multiply
    with np.errstate(all="ignore"):
        for y, season in zip(Y.T[p:, :, None], itertools.cycle(ring)):
            add(L, B, base)
            join(base, season, err)
            subtract(y, err, err)
            multiply(err, err, err)
            add(sse, err, sse)
            part(y, season, L_new)
            multiply(L_new, A, L_new)
            multiply(base, A1, base)
            add(L_new, base, L_new)
            subtract(L_new, L, L)
            multiply(L, Bt, L)
            multiply(B, B1, B)
            add(B, L, B)
            part(y, L_new, base)
            multiply(base, G, base)
            multiply(season, G1, season)
            add(season, base, season)
            L, L_new = L_new, L
    return sse


def run(Y, alpha, beta, gamma, p: int, multiplicative: bool, horizon: int = 0):
    """Full pass for one parameter set per series.

    Returns a dict of arrays: ``fitted``, ``level``, ``trend``, ``season``
    (each ``(S, n)``; NaN where undefined), final ``L``, ``B``, the final
    ``p`` seasons in time order (``last_season``), ``sse`` and ``forecast``
    (``(S, horizon)``). ``level``/``trend`` at ``t`` are the values after
    step ``t``; ``season[t]`` is ``S[t]``.
    """
    Y, (level0, trend0, season0) = _prepare(Y, p, multiplicative)
    S, n = Y.shape
    A = np.asarray(alpha, dtype=np.float64).reshape(S)
    Bt = np.asarray(beta, dtype=np.float64).reshape(S)
    G = np.asarray(gamma, dtype=np.float64).reshape(S)
    A1, B1, G1 = 1.0 - A, 1.0 - Bt, 1.0 - G
    fitted = np.full((S, n), np.nan)
    level = np.full((S, n), np.nan)
    trend = np.full((S, n), np.nan)
    season = np.full((S, n), np.nan)
    season[:, :p] = season0
    L = level0.copy()
    B = trend0.copy()
    sse = np.zeros(S)
    with np.errstate(all="ignore"):
        for t in range(p, n):
            y = Y[:, t]
            s_old = season[:, t - p]
            base = L + B
            if multiplicative:
                f = base * s_old
                L_new = A * (y / s_old) + A1 * base
                B = Bt * (L_new - L) + B1 * B
                season[:, t] = G * (y / L_new) + G1 * s_old
            else:
                f = base + s_old
                L_new = A * (y - s_old) + A1 * base
                B = Bt * (L_new - L) + B1 * B
                season[:, t] = G * (y - L_new) + G1 * s_old
            L = L_new
            fitted[:, t] = f
            level[:, t] = L
            trend[:, t] = B
            err = y - f
            sse = sse + err * err
        last = season[:, n - p :]
        fc = np.empty((S, horizon))
        for h in range(1, horizon + 1):
            s = last[:, (h - 1) % p]
            fc[:, h - 1] = (L + h * B) * s if multiplicative else (L + h * B) + s
    return {
        "fitted": fitted,
        "level": level,
        "trend": trend,
        "season": season,
        "L": L,
        "B": B,
        "last_season": last,
        "sse": sse,
        "forecast": fc,
        "init_level": level0,
        "init_trend": trend0,
        "init_season": season0,
    }


def _rank_sse(sse: np.ndarray) -> np.ndarray:
    """Non-finite SSE ranks after every finite one."""
    return np.where(np.isfinite(sse), sse, np.inf)


def grid_search(Y, p: int, multiplicative: bool, axis=GRID_AXIS, chunk_cells: int = 1 << 20):
    """Best ``(alpha, beta, gamma)`` on the grid ``axis³`` per series.

    Candidates are ordered by alpha, then beta, then gamma, and the first
    one with the smallest SSE wins, so ties go to the smallest parameters.
    Returns ``params (S, 3)`` and ``sse (S,)``.
    """
    Y, init = _prepare(Y, p, multiplicative)
    a, b, g = np.meshgrid(axis, axis, axis, indexing="ij")
    cand = np.stack([a.ravel(), b.ravel(), g.ravel()], axis=1)
    C = len(cand)
    S = Y.shape[0]
    best_p = np.empty((S, 3))
    best_s = np.empty(S)
    step = max(1, chunk_cells // (C * max(1, p // 7)))
    for lo in range(0, S, step):
        hi = min(S, lo + step)
        sub_init = tuple(x[lo:hi] for x in init)
        sse = sse_batch(Y[lo:hi], cand[None, :, 0], cand[None, :, 1], cand[None, :, 2], p, multiplicative, sub_init)
        idx = np.argmin(_rank_sse(sse), axis=1)
        best_p[lo:hi] = cand[idx]
        best_s[lo:hi] = sse[np.arange(hi - lo), idx]
    return best_p, best_s


# The 26 neighbours of a point in a 3 x 3 x 3 stencil.
_STENCIL = np.array(
    [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1) if (i, j, k) != (0, 0, 0)],
    dtype=np.float64,
)


def fit(
    Y,
    p: int,
    multiplicative: bool,
    start=START,
    max_evals: int = 30000,
    tol: float = 1e-6,
    first_step: float = 0.05,
    max_step: float = 0.2,
    scales=(1.0,),
    chunk_cells: int = 1 << 20,
):
    """Smoothing parameters in ``[0, 1]³`` minimising SSE, per series.

    A bounded, derivative-free search. It scores the start point and the
    ``0.1..0.9`` grid, then repeatedly scores the 26 neighbours of the best
    point in a 3 x 3 x 3 stencil (at ``step`` times each of ``scales``),
    clipped to the bounds. A better neighbour becomes the
    new centre and the step grows to twice the scale that found it; when no
    neighbour is better the step drops below the smallest scale tried. The
    search stops when the step is below ``tol`` or when ``max_evals`` SSE
    evaluations are spent, so the result is never worse than the start point
    or the grid optimum. Series are searched in chunks whose state, a season
    per candidate, takes at most about ``60 * chunk_cells`` bytes.
    Returns ``params (S, 3)``, ``sse (S,)`` and evaluations used.
    """
    rows_at_once = max(1, chunk_cells // (len(_STENCIL) * len(scales) * max(1, p // 7)))
    if len(Y) > rows_at_once:
        parts = [
            fit(Y[lo : lo + rows_at_once], p, multiplicative, start, max_evals, tol, first_step, max_step, scales, chunk_cells)
            for lo in range(0, len(Y), rows_at_once)
        ]
        return np.concatenate([x[0] for x in parts]), np.concatenate([x[1] for x in parts]), max(x[2] for x in parts)
    Y, init = _prepare(Y, p, multiplicative)
    S = Y.shape[0]
    gp, gs = grid_search(Y, p, multiplicative)
    st = np.broadcast_to(np.asarray(start, dtype=np.float64), (S, 3))
    ss = sse_batch(Y, st[:, :1], st[:, 1:2], st[:, 2:3], p, multiplicative, init)[:, 0]
    use_start = _rank_sse(ss) <= _rank_sse(gs)
    center = np.where(use_start[:, None], st, gp)
    best = np.where(use_start, ss, gs)
    evals = np.full(S, len(GRID_AXIS) ** 3 + 1)
    scales = np.asarray(scales, dtype=np.float64)
    moves = (scales[:, None, None] * _STENCIL[None, :, :]).reshape(-1, 3)
    move_scale = np.repeat(scales, len(_STENCIL))
    per_round = len(moves)
    shrink = scales.min() / 2.0
    step = np.full(S, first_step)
    active = evals + per_round <= max_evals
    while active.any():
        rows = np.nonzero(active)[0]
        # A pass over few series takes as long with more candidates: it also scores
        # the smaller steps that come next for series that find nothing better.
        ahead = int(np.clip(BLOCK_CELLS // (len(rows) * per_round), 1, MOST_AHEAD))
        steps = [step[rows]]
        while len(steps) < ahead:
            steps.append(steps[-1] * shrink)
        cand = np.concatenate([np.clip(center[rows, None, :] + x[:, None, None] * moves[None, :, :], 0.0, 1.0) for x in steps], axis=1)
        sub_init = tuple(x[rows] for x in init)
        scored = sse_batch(Y[rows], cand[:, :, 0], cand[:, :, 1], cand[:, :, 2], p, multiplicative, sub_init)
        at = np.arange(len(rows))
        for k in range(ahead):
            sse = scored[at, k * per_round : (k + 1) * per_round]
            rank = _rank_sse(sse)
            j = np.argmin(rank, axis=1)
            r = np.arange(len(at))
            here = rows[at]
            evals[here] += per_round
            better = rank[r, j] < _rank_sse(best[here])
            moved = here[better]
            center[moved] = cand[at[better], k * per_round + j[better]]
            best[moved] = sse[r[better], j[better]]
            step[moved] = np.minimum(step[moved] * move_scale[j[better]] * 2.0, max_step)
            step[here[~better]] *= shrink
            active[here] = (step[here] >= tol) & (evals[here] + per_round <= max_evals)
            at = at[~better & active[here]]
            if len(at) == 0:
                break
    return center, best, int(evals.max())
