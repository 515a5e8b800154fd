import numpy as np

from daycast.functions.calendar import Calendar
from daycast.operators.series import forecast_calendar
from daycast.plans import ingest
from daycast.sources.declarations import current_lines
from daycast.sources.tables import read_table


def test_daily_calendar_with_horizon(spark):
    keys = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    out = forecast_calendar(keys, ["key"], Calendar.daily("2018-01-01", "2018-06-30"), 31).toPandas()
    a = out[out.key == "a"].sort_values("t")
    assert len(a) == 212 and len(out) == 3 * 212
    future = a[a.is_forecast]
    assert len(future) == 31
    assert future.label.iloc[0] == "2018-07-01 00:00:00" and future.label.iloc[-1] == "2018-07-31 00:00:00"


def test_five_minute_calendar(spark):
    keys = spark.createDataFrame([("a",)], "key string")
    cal = Calendar.from_bounds("2018-06-30 00:00:00", "2018-06-30 00:00:00", "MINUTE", 5)
    out = forecast_calendar(keys, ["key"], cal, 31).toPandas().sort_values("t")
    assert len(out) == 32
    assert out.label.iloc[0] == "2018-06-30 00:00:00" and out.label.iloc[-1] == "2018-06-30 02:35:00"


def test_quantiles_within_rank_band(spark, sf001):
    got = ingest.value_quantiles_approx(spark, sf001).toPandas()
    cur = current_lines(read_table(spark, sf001, "declarations"), ["key", "price"]).toPandas()
    cur = cur[np.isfinite(cur.price.astype(float))]
    for row in got.itertuples():
        prices = np.sort((cur[cur.key.isna()] if row.key is None else cur[cur.key == row.key]).price.to_numpy(float))
        n = len(prices)
        assert row.n == n
        for f, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75), (0.99, row.q99)):
            lo = np.searchsorted(prices, q, side="left") + 1
            hi = np.searchsorted(prices, q, side="right")
            # Some rank of the reported value lies in the allowed band.
            assert hi >= lo and max(lo, (f - 0.01) * n) <= min(hi, (f + 0.01) * n + 1), (row.key, f)


def test_text_lines_round_trip(spark, sf0001):
    from daycast.plans import holt_winters, landed

    lines = [r.line for r in landed.forecast_text_sink(spark, sf0001).collect()]
    fc = holt_winters.hw_forecast(spark, sf0001).toPandas()
    expected = {(k if k is not None else "", str(d), f) for k, d, f in zip(fc.key, fc.day, fc.forecast)}
    got = set()
    for line in lines:
        key, day, value = line.rsplit(",", 2)
        assert value == repr(float(value))
        got.add((key, day, float(value)))
    assert got == expected and len(lines) == len(fc)
