import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from daycast.plans.any_table import forecast_series, local_time
from daycast.sources.screening import screened, typical_prices


def test_forecasts_and_models_of_one_call(spark):
    # Made-up sales: one key beyond the exact range of a double, a null key, and one without values.
    big = 2**60 + 1
    start = dt.date(2024, 1, 1)
    rows = [(k, start + dt.timedelta(days=i), 10.0 + i % 7, "x") for k in (big, None) for i in range(28)]
    rows += [(5, start, None, "x"), (5, start, float("nan"), "x"), (6, None, 1.0, "x"), (7, dt.date(2025, 1, 1), 1.0, "x")]
    table = spark.createDataFrame(rows, "store long, t date, value double, status string")
    found = forecast_series(table, "t", "value", ["store"], "2024-01-01", "2024-01-28", horizon=3)
    assert {r.store: r.status for r in found.models.collect()} == {big: "ok", None: "ok", 5: "has_gaps"}
    got = {(r.store, r.step): (r.day, r.forecast) for r in found.forecasts.collect()}
    assert set(got) == {(k, s) for k in (big, None) for s in (1, 2, 3)}
    assert got[big, 1][0] == dt.date(2024, 1, 29) and got[big, 1][1] == pytest.approx(10, rel=0.05)


@pytest.mark.parametrize(
    "wrong",
    [{"model": "other"}, {"model_type": "other"}, {"period": 0}, {"horizon": 0}, {"reducer": "other"}, {"fill": "other"}, {"key_cols": []}, {"last_day": "2023-01-01"}, {"key_cols": ["status"]}],
)
def test_wrong_arguments_start_no_job(spark, wrong):
    fails = F.udf(lambda x: 1 / 0, "double")
    table = spark.createDataFrame([("a", "b", dt.date(2024, 1, 1))], "key string, status string, t date").withColumn("v", fails("key"))
    call = {"time_col": "t", "value_col": "v", "key_cols": ["key"], "first_day": "2024-01-01", "last_day": "2024-02-01"} | wrong
    with pytest.raises(ValueError):
        forecast_series(table, **call)


def test_local_time_ignores_the_session_zone(spark):
    moments = spark.sql("select timestamp_seconds(1520751600) as at, timestamp_ntz'2018-03-11 07:00:00' as utc")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = moments.select(
            *[local_time(F.col(c), moments.schema[c].dataType, "America/New_York").alias(c) for c in ("at", "utc")],
            local_time(F.col("at"), moments.schema["at"].dataType, None).alias("plain"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # The hour in which daylight saving starts.
    assert row.at == row.utc == dt.datetime(2018, 3, 11, 3) and row.plain == dt.datetime(2018, 3, 11, 7)


def test_typical_price_is_the_exact_median(spark):
    inf = float("inf")
    prices = {
        "many": [float((i * 7919) % 5003 + 1) for i in range(5003)] + [3.0] * 501,
        "two": [1.0, 4.0],
        None: [2.0, 2.0, 2.0, 2001.0, -2001.0, 2000.0, inf],
        "none": [-1.0, 0.0, -5000.0, -inf, None],
    }
    lines = spark.createDataFrame([(k, p) for k, ps in prices.items() for p in ps], "key string, price double")
    typical = typical_prices(lines)
    expected = {k: statistics.median(p for p in ps if p and 0 < p < inf) for k, ps in prices.items() if k != "none"}
    assert {r.of: r.typical for r in typical.collect()} == expected
    aside = screened(lines, typical).where("set_aside").collect()
    assert sorted((str(r.key), r.price) for r in aside) == [("None", -2001.0), ("None", 2001.0), ("None", inf), ("none", -inf)]
