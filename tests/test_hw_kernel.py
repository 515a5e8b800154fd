import numpy as np
import pytest

from daycast.operators import hw_kernel as K

# Known answers at alpha = beta = gamma = 0.5, worked out in exact fractions.
F2 = [
    (
        [10, 20, 12, 22, 14, 24], 2, False,
        (14.5, 1.0, [-4.5, 4.5]),
        [11, 21.75, 14.4375, 24.234375],
        (19.5546875, 1.14453125), 1.3088378906,
        [16.33984375, 26.34765625, 18.62890625],
    ),
    (
        [10, 20, 12, 22, 14, 24], 2, True,
        (14.5, 1.0, [0.7209302326, 1.2790697674]),
        [11.1744186047, 22.2032070518, 13.5938602332, 25.7621281154],
        (19.4972838529, 1.0397371723), 3.9929227515,
        [15.1803845881, 27.0472263614, 16.7174731586],
    ),
    (
        [3, 9, 6, 6, 15, 9, 12, 18, 12], 3, False,
        (4.5, 1.4, [-3, 4, -1]),
        [2.9, 13.625, 11.83125, 11.0015625, 20.130078125, 14.5415039062],
        (14.9785644531, 0.8926513672), 31.509953928,
        [13.8958251953, 20.5750976563, 15.3133300781],
    ),
]


@pytest.mark.parametrize("y,p,mult,init,fitted,final,sse,fc", F2)
def test_known_answers(y, p, mult, init, fitted, final, sse, fc):
    Y = np.array([y], dtype=float)
    L, B, S = K.initial_state(Y, p, mult)
    assert np.allclose([L[0], B[0]], init[:2], rtol=1e-9)
    assert np.allclose(S[0], init[2], rtol=1e-9)
    r = K.run(Y, [0.5], [0.5], [0.5], p, mult, 3)
    assert np.allclose(r["fitted"][0, p:], fitted, rtol=1e-9)
    assert np.allclose([r["L"][0], r["B"][0]], final, rtol=1e-9)
    assert np.isclose(r["sse"][0], sse, rtol=1e-9)
    assert np.allclose(r["forecast"][0], fc, rtol=1e-9)
    batch = K.sse_batch(Y, np.array([[0.5]]), np.array([[0.5]]), np.array([[0.5]]), p, mult)
    assert batch[0, 0] == r["sse"][0]


def test_true_zero_in_detrended_series():
    # Detrended values _, 0, 2, -4, 5, _: a zero is a real value.
    L, B, S = K.initial_state(np.array([[3, 6, 9, 6, 15, 9]], dtype=float), 3, False)
    assert np.allclose(S[0], [-25 / 6, 7 / 3, 11 / 6])


@pytest.mark.parametrize("mult,season", [(False, [-2, 2, 0]), (True, [0.8, 1.2, 1.0])])
def test_periodic_series(mult, season):
    Y = np.array([[8, 12, 10] * 3], dtype=float)
    r = K.run(Y, [0.3], [0.1], [0.1], 3, mult, 3)
    assert np.allclose(r["init_season"][0], season)
    assert np.isclose(r["L"][0], 10) and np.isclose(r["B"][0], 0, atol=1e-12)
    assert np.isclose(r["sse"][0], 0, atol=1e-18)
    assert np.allclose(r["forecast"][0], [8, 12, 10])


def test_batch_rows_are_independent():
    rng = np.random.default_rng(1)
    Y = 100 + rng.normal(0, 5, size=(6, 60)).cumsum(axis=1) + 50
    alone = [K.run(Y[i : i + 1], [0.3], [0.1], [0.1], 7, True, 5)["forecast"][0] for i in range(6)]
    together = K.run(Y, [0.3] * 6, [0.1] * 6, [0.1] * 6, 7, True, 5)["forecast"]
    assert np.array_equal(np.stack(alone), together)


def test_fit_is_bounded_and_never_worse():
    rng = np.random.default_rng(7)
    t = np.arange(120)
    Y = 200 + 0.5 * t + 20 * np.sin(2 * np.pi * t / 7)[None, :] + rng.normal(0, 3, size=(5, 120))
    P, sse, evals = K.fit(Y, 7, True)
    assert evals <= 30000
    assert (P >= 0).all() and (P <= 1).all()
    gp, gs = K.grid_search(Y, 7, True)
    start = K.sse_batch(Y, np.full((5, 1), 0.3), np.full((5, 1), 0.1), np.full((5, 1), 0.1), 7, True)[:, 0]
    assert (sse <= gs * (1 + 1e-9)).all() and (sse <= start * (1 + 1e-9)).all()
    again = K.run(Y, P[:, 0], P[:, 1], P[:, 2], 7, True)["sse"]
    assert np.allclose(again, sse, rtol=1e-12)


def test_grid_ties_go_to_smallest():
    # A constant series fits every candidate perfectly.
    Y = np.full((1, 28), 5.0)
    P, s = K.grid_search(Y, 7, False)
    assert list(P[0]) == [0.1, 0.1, 0.1] and s[0] == 0


def test_search_in_chunks_and_long_periods_stays_small():
    import tracemalloc

    rng = np.random.default_rng(6)
    Y = 100 + rng.normal(size=(6, 800)) + 10 * np.sin(np.arange(800) * 2 * np.pi / 365)
    tracemalloc.start()
    params, sse, _ = K.fit(Y, 365, False, max_evals=900, chunk_cells=1 << 16)
    assert tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()
    one, alone, _ = K.fit(Y[4:5], 365, False, max_evals=900)
    assert np.allclose(params[4], one[0]) and np.isclose(sse[4], alone[0])


def test_finer_search_gains_next_to_nothing():
    rng = np.random.default_rng(7)
    Y = 100 + rng.normal(size=(8, 120)).cumsum(axis=1) + 5 * np.tile(rng.normal(size=7), 18)[:120]
    _, sse, _ = K.fit(Y, 7, False)
    _, finer, _ = K.fit(Y, 7, False, tol=1e-8)
    assert (sse <= finer * (1 + 1e-6)).all()


def test_block_size_changes_nothing(monkeypatch):
    Y = 100 + np.random.default_rng(9).normal(size=(5, 60)).cumsum(axis=1)
    whole = K.grid_search(Y, 7, True)
    monkeypatch.setattr(K, "BLOCK_CELLS", 1)
    assert all(np.array_equal(x, y) for x, y in zip(whole, K.grid_search(Y, 7, True)))


def test_state_of_a_block_stays_small_for_long_periods(monkeypatch):
    Y = 100 + np.random.default_rng(10).normal(size=(200, 80)).cumsum(axis=1)
    seasons, score = [], K._sse_block
    monkeypatch.setattr(K, "_sse_block", lambda Y, *args: seasons.append(len(Y) * args[-1] * 30) or score(Y, *args))
    params = np.full((200, 26), 0.3)
    K.sse_batch(Y, params, params, params, 30, True)
    assert max(seasons) <= 1 << 16


def test_scoring_steps_ahead_saves_passes_and_changes_nothing(monkeypatch):
    Y = 100 + np.random.default_rng(3).normal(size=(4, 70)).cumsum(axis=1)
    passes, score = [], K.sse_batch
    monkeypatch.setattr(K, "sse_batch", lambda *args: passes.append(1) or score(*args))
    ahead = K.fit(Y, 7, True)
    few = len(passes)
    monkeypatch.setattr(K, "MOST_AHEAD", 1)
    single = K.fit(Y, 7, True)
    assert all(np.array_equal(x, y) for x, y in zip(ahead, single))
    assert few < 0.8 * (len(passes) - few)
