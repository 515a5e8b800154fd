import pytest

from daycast.operators.fill import fill

# The worked example of the fills: observations at t = 1, 4, 6 of 0..8.
SERIES = [None, 2.0, None, None, 8.0, None, 4.0, None, None]
EXPECTED = {
    ("linear", False): [None, 2, 4, 6, 8, 6, 4, None, None],
    ("linear", True): [2, 2, 4, 6, 8, 6, 4, 4, 4],
    ("nearest", False): [2, 2, 2, 8, 8, 8, 4, 4, 4],
    ("next", False): [2, 2, 8, 8, 8, 4, 4, None, None],
    ("previous", False): [None, 2, 2, 2, 8, 8, 4, 4, 4],
}


def _long(spark):
    rows = [("a", t, v) for t, v in enumerate(SERIES)]
    # A second key with the same series, a null key, and a key without any
    # observation share the partitions.
    rows += [(None, t, v) for t, v in enumerate(SERIES)]
    rows += [("empty", t, None) for t in range(len(SERIES))]
    return spark.createDataFrame(rows, "key string, t int, value double")


@pytest.mark.parametrize("method,hold", sorted(EXPECTED))
def test_fill_methods(spark, method, hold):
    out = fill(_long(spark), ["key"], method, hold_edges=hold).toPandas()
    for key in ("a", None):
        part = out[out.key.isna()] if key is None else out[out.key == key]
        got = [None if v != v else v for v in part.sort_values("t").filled]
        assert got == EXPECTED[(method, hold)]
    empty = out[out.key == "empty"]
    assert empty.filled.isna().all()


def test_fill_is_idempotent(spark):
    once = fill(_long(spark), ["key"], "linear").select("key", "t", "filled")
    twice = fill(once.withColumnRenamed("filled", "value"), ["key"], "linear").toPandas()
    first = once.toPandas()
    m = first.merge(twice, on=["key", "t"], how="inner")
    assert ((m.filled_x == m.filled_y) | (m.filled_x.isna() & m.filled_y.isna())).all()
