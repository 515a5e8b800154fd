import datetime as dt

import pytest
from pyspark.sql import functions as F

from daycast.functions.calendar import Calendar
from daycast.operators import holt_winters as HW
from daycast.operators import series as S
from daycast.plans.prepare import prepared_packed

D = dt.datetime


def _obs(spark, rows):
    return spark.createDataFrame(rows, "key string, ts timestamp_ntz, value double")


def test_alignment_rules(spark):
    cal = Calendar.daily("2018-01-01", "2018-01-05")
    rows = [
        ("a", D(2018, 1, 1, 9), 1.0),
        ("a", D(2018, 1, 1, 17), 3.0),  # two rows on one day
        ("a", D(2018, 1, 5, 23, 59), 5.0),  # last minute of the end day
        ("a", D(2018, 1, 6, 0, 0), 100.0),  # outside
        ("a", None, 9.0),  # no time
        ("b", D(2018, 1, 3), None),  # a day with rows but no value
        (None, D(2018, 1, 2), 2.0),  # the null key is a series of its own
    ]
    for reducer, first in (("sum", 4.0), ("avg", 2.0), ("min", 1.0), ("max", 3.0)):
        out = S.align(_obs(spark, rows), cal, ["key"], reducer).toPandas()
        a = out[out.key == "a"].sort_values("t")
        assert list(a.t) == [0, 1, 2, 3, 4]
        assert a.value.iloc[0] == first and a.value.iloc[4] == 5.0
        assert a.value.iloc[1:4].isna().all()
        assert out[out.key == "b"].value.isna().all() and len(out[out.key == "b"]) == 5
        assert out[out.key.isna()].value.notna().sum() == 1


def test_empty_input_keeps_schema(spark):
    cal = Calendar.daily("2018-01-01", "2018-01-31")
    packed = prepared_packed(_obs(spark, []), cal, ["key"], "multiplicative", 7)
    table = HW.fit_models(packed, ["key"], "multiplicative", 7, (0.3, 0.1, 0.1), 3)
    out = HW.forecasts(table, ["key"], cal.future_day)
    assert out.count() == 0
    assert out.columns == ["key", "step", "day", "forecast"]


def test_status_and_isolation(spark):
    cal = Calendar.daily("2018-01-01", "2018-01-28")
    good = [("good", D(2018, 1, d), 10.0 + (d % 7)) for d in range(1, 29)]
    rows = good + [
        ("zero", D(2018, 1, d), 0.0 if d == 5 else 4.0) for d in range(1, 29)
    ] + [
        ("inf", D(2018, 1, 3), float("inf")), ("inf", D(2018, 1, 9), 1.0),
        ("nothing", D(2018, 1, 4), None),
    ]
    packed = prepared_packed(_obs(spark, rows), cal, ["key"], "multiplicative", 7)
    status = dict(packed.select("key", "status").collect())
    assert status == {"good": "ok", "zero": "non_positive", "inf": "non_finite", "nothing": "has_gaps"}
    additive = dict(prepared_packed(_obs(spark, rows), cal, ["key"], "additive", 7).select("key", "status").collect())
    assert additive["zero"] == "ok"
    short = prepared_packed(_obs(spark, rows), Calendar.daily("2018-01-01", "2018-01-13"), ["key"], "additive", 7)
    assert {r[0] for r in short.select("status").collect()} == {"too_short"}

    def forecast_of_good(frame):
        p = prepared_packed(frame, cal, ["key"], "multiplicative", 7)
        t = HW.fit_models(p, ["key"], "multiplicative", 7, "fit", 5, partitions=2)
        return [r.forecast for r in t.where(F.col("key") == "good").collect()][0]

    assert forecast_of_good(_obs(spark, rows)) == forecast_of_good(_obs(spark, good))


def test_gap_profile(spark):
    cal = Calendar.daily("2018-01-01", "2018-01-09")
    rows = [("a", D(2018, 1, d), 1.0) for d in (2, 5, 7)] + [("b", D(2018, 1, 3), None)]
    out = {r.key: r for r in S.gap_profile(S.align(_obs(spark, rows), cal, ["key"]), ["key"], cal.n).collect()}
    a, b = out["a"], out["b"]
    assert (a.observed, a.missing, a.leading, a.trailing, a.longest_inner) == (3, 6, 1, 2, 2)
    assert (b.observed, b.leading, b.trailing, b.longest_inner) == (0, 9, 9, 0)


def test_calendar_helpers():
    cal = Calendar.daily("2018-01-01", "2018-06-30")
    assert cal.n == 181 and cal.end == D(2018, 6, 30)
    five = Calendar.from_bounds("2018-06-30 00:00:00", "2018-06-30 00:00:00", "MINUTE", 5)
    assert five.n == 1
    with pytest.raises(ValueError):
        Calendar.daily("2018-06-30", "2018-01-01")
