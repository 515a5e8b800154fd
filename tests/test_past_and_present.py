"""Tables as known at a past moment, refreshed models, alerts and borrowed series. All declarations are made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest

from daycast.functions.calendar import Calendar
from daycast.plans import late_data, refresh
from daycast.plans.catalog import catalog_series
from daycast.streaming.alerts import AlertStream, alert_view
from daycast.streaming.declarations import declaration_rows

SCHEMA = "decl_no long, line_no int, revision int, acpt_date timestamp_ntz, key string, dclr_usd_prc string, loaded_at timestamp_ntz"


def line(number, day, key, price, revision=0, delay=0):
    accepted = dt.datetime(2018, 1, 1, 9) + dt.timedelta(days=day)
    return (number, 1, revision, accepted, key, str(price), accepted + dt.timedelta(days=delay, hours=1))


def test_values_by_origin_equal_a_table_per_origin(spark):
    rng, rows = random.Random(4), []
    for number in range(400):
        for revision in range(rng.choice([1, 1, 1, 2, 3])):
            rows.append(line(number, rng.randrange(60), rng.choice(["a", "b", None]), rng.choice([5, 7.5, "x", -2]), revision, rng.randrange(40)))
    rows += rows[:50]
    origins = [dt.date(2018, 1, 20), dt.date(2018, 1, 31), dt.date(2018, 2, 10)]
    revisions = late_data.dated_revisions(spark.createDataFrame(rows, SCHEMA))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in late_data.values_by_origin(revisions, origins, 15, 6).collect()}
    want = {}
    for origin in origins:
        first = origin - dt.timedelta(days=14)
        for column, known in enumerate((lambda r: r[6].date() <= origin, lambda r: True)):
            current = {}
            for r in sorted(set(filter(known, rows)), key=lambda r: r[2]):
                current[r[0]] = r
            for r in current.values():
                t = (r[3].date() - first).days
                if 0 <= t < 21 and r[5] != "x":
                    sums = want.setdefault((origin, r[4], t), [None, None])
                    sums[column] = (sums[column] or 0) + float(r[5])
    assert {k: v for k, v in got.items() if v != (None, None)} == {k: tuple(v) for k, v in want.items()}


def test_the_table_is_scanned_once_for_all_origins(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/declarations.parquet")
    days = late_data.values_by_origin(late_data.dated_revisions(table), late_data.ORIGINS)
    plan = days._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1


def test_only_changed_keys_are_fitted_again(spark, tmp_path, monkeypatch):
    window = Calendar.daily("2018-01-01", "2018-01-28")
    rng = random.Random(5)
    rows = [line(100 * k + day, day, key, rng.randint(5, 20)) for k, key in enumerate(["a", "b", None, "gone"]) for day in range(28)]
    models, fitted = str(tmp_path / "models"), []
    fit = refresh.HW.fit_models
    monkeypatch.setattr(refresh.HW, "fit_models", lambda rows, *a, **k: fitted.append({r.key for r in rows.collect()}) or fit(rows, *a, **k))
    table = lambda rows: spark.createDataFrame(rows, SCHEMA)
    first = {r.key: r for r in refresh.refresh_models(table(rows), models, window).collect()}
    assert {r.change for r in first.values()} == {"new"}
    moved = [r for r in rows if r[4] != "gone"] + [line(105, 5, "b", 99, revision=1), line(999, 3, "fresh", 4)]
    second = {r.key: r for r in refresh.refresh_models(table(moved), models, window).collect()}
    assert {k: r.change for k, r in second.items()} == {"a": "same", "b": "changed", None: "same", "fresh": "new"}
    assert fitted[1] == {"b", "fresh"} and second["a"][3:] == first["a"][3:] and second["b"].alpha is not None
    whole = {r.key: r for r in refresh.refresh_models(table(moved), str(tmp_path / "other"), window).collect()}
    third = {r.key: r for r in refresh.refresh_models(table(moved), models, window).collect()}
    assert {r.change for r in third.values()} == {"same"} and fitted[-1] == set()
    for key, row in third.items():
        assert row[2:] == second[key][2:] and row.sse == pytest.approx(whole[key].sse)


def test_amendments_withdraw_alerts(spark, tmp_path):
    day = dt.date(2018, 1, 4)
    ranges = spark.createDataFrame([("a", day, 5.0, 1.0, 9.0), (None, day, 5.0, 1.0, 9.0), ("b", day, 5.0, None, None), ("c", day, 5.0, 1.0, 9.0)], "key string, day date, forecast double, low95 double, high95 double")
    batches = [[line(1, 3, "a", 10), line(2, 3, None, 0.5), line(3, 3, "b", 99), line(4, 3, "c", 9)], [line(1, 3, "a", 8, revision=1), line(5, 3, "c", 1)], [line(6, 9, "a", 1)]]
    wanted = [{("a", 10.0, "high"), (None, 0.5, "low")}, {(None, 0.5, "low"), ("c", 10.0, "high")}, {(None, 0.5, "low"), ("c", 10.0, "high")}]
    for number, (rows, alerts) in enumerate(zip(batches, wanted, strict=True)):
        arriving = spark.createDataFrame(rows, SCHEMA)
        arriving.coalesce(1).write.parquet(f"{tmp_path}/landing/{number}")
        for _ in range(2):  # the second start finds nothing new and changes nothing
            stream = AlertStream(f"{tmp_path}/state", ranges)
            stream.start(declaration_rows(spark, f"{tmp_path}/landing", arriving.schema)).awaitTermination()
        assert {(r.key, r.value, r.side) for r in alert_view(spark, stream.alert_dir).collect()} == alerts


def test_thin_series_borrow_from_their_chapter(spark):
    full, rising = [10.0] * 14, [float(i + 1) for i in range(14)]
    rows = [
        ("full", full, [True] * 14, 14),
        ("rising", rising, [True] * 14, 14),
        ("negative", [-1.0, *full[1:]], [True] * 14, 14),
        ("thin", [3.0] * 14, [True, *[False] * 13], 1),
        ("zero", [0.0] * 14, [True, *[False] * 13], 1),
        ("alone", [3.0] * 14, [True, *[False] * 13], 1),
    ]
    packed = spark.createDataFrame(rows, "key string, values array<double>, seen array<boolean>, observed int")
    listed = [("full", "10a", False), ("rising", "10b", True), ("negative", "10", True), ("thin", "10", True), ("zero", "10", True), ("never", "10", True), ("alone", "20", True), ("off", "10", False)]
    got = {r.series_key: r for r in catalog_series(packed, spark.createDataFrame(listed, "series_key string, hs_code string, active boolean")).collect()}
    assert {k: r.source for k, r in got.items()} == {"rising": "multiplicative", "negative": "additive", "thin": "chapter", "zero": "chapter", "never": "chapter", "alone": "none"}
    shared = (np.array(full) + np.array(rising)) / 2
    assert np.allclose(got["never"]["values"], shared) and np.allclose(got["zero"]["values"], shared)
    assert np.allclose(got["thin"]["values"], shared * 3 / shared.mean()) and got["alone"]["values"] is None
