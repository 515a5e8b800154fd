"""Hard negatives against a sort of all scores."""

import numpy as np
from pyspark.sql import functions as F

from daycast.llm import hard_negatives as mining


def expected(ids, labels, x, every):
    found = []
    for i in np.flatnonzero(ids % every == 0):
        score = x @ x[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[i] and ids[j] != ids[i]][:5]:
            fits = (labels[order] != labels[i]) & (30 * score[p] <= 100 * score[order]) & (100 * score[order] <= 90 * score[p])
            found += [(ids[i], ids[p], k + 1, ids[n], score[p], score[n]) for k, n in enumerate(order[fits][:10])]
    return sorted(tuple(map(int, r)) for r in found)


def mined(spark, ids, labels, vectors, every=5):
    rows = [(int(i), None if y is None else int(y), None if v is None else [None if c is None else float(c) for c in v], 1) for i, y, v in zip(ids, labels, vectors, strict=True)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, score int").repartition(3)
    return sorted(map(tuple, mining.hard_negatives(table, F.col("vec_id") % every == 0).collect()))


def test_all_scores_of_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(mining, "ROWS", 64)
    monkeypatch.setattr(mining, "ANCHORS", 7)
    monkeypatch.setattr(mining, "ANCHOR_BYTES", 1500)  # several blocks of anchors
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    v = centres[rng.integers(0, 6, 400)] + 0.4 * rng.normal(size=(400, 12))
    v[200:260] = v[7]  # copies: ties go to the smaller id
    v[300:303] = 0
    v[310:320] *= 40  # lengths differ
    ids, labels = rng.permutation(400), rng.integers(0, 3, 400)
    assert mined(spark, ids, labels, v) == expected(ids, labels, np.floor(256 * v).astype(np.int64), 5)


def test_large_components_are_scored_exactly(spark):
    rng = np.random.default_rng(4)
    v = rng.integers(1, 2**18, size=(60, 8)) + 0.5  # sums beyond 2**53
    ids, labels = np.arange(60), np.arange(60) % 2
    assert mined(spark, ids, labels, v) == expected(ids, labels, np.floor(256 * v).astype(np.int64), 5)


def test_rows_that_take_no_part(spark):
    good = [[1.0, 0.0], [1.0, 0.1], [0.8, 0.1], [0.7, 0.2]]
    odd = [None, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1e30, 1.0]]
    want = mined(spark, range(4), [1, 1, 2, 2], good)
    assert want and mined(spark, range(10), [1, 1, 2, 2, None, 1, 2, 1, 2, 2], [*good, [1.0, 0.0], *odd]) == want
    assert mined(spark, [], [], []) == []
    assert mined(spark, [0, 1], [1, 2], good[:2]) == []  # no positive


def test_windows_hold_every_row_that_can_matter():
    rng = np.random.default_rng(5)
    for _ in range(200):
        x, a = rng.normal(size=(50, 3)) * 100, rng.normal(size=(4, 3)) * 100
        reference = np.array([[1.0, 0, 0]])
        rows = mining.Vectors(np.arange(50), np.zeros(50), np.floor(x), np.linalg.norm(np.floor(x), axis=1))
        anchors = mining.Vectors(np.arange(4), np.zeros(4), np.floor(a), np.linalg.norm(np.floor(a), axis=1))
        angle = mining.angles(rows, reference)[:, 0]
        order = np.argsort(angle)
        score = anchors.x @ rows.x[order].T
        least = rng.integers(-5000, 20000, 4)
        most = least + rng.integers(0, 9000, 4)
        first, last = mining.windows(mining.angles(anchors, reference)[:, 0], anchors.length, angle[order], rows.length.min(), rows.length.max(), least, most)
        for i in range(4):
            inside = np.flatnonzero((score[i] >= least[i]) & (score[i] <= most[i]))
            assert ((inside >= first[i]) & (inside < last[i])).all()
