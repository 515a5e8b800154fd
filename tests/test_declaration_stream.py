import datetime as dt

import pytest

from daycast.functions.calendar import Calendar
from daycast.operators import holt_winters as HW
from daycast.plans.prepare import prepared_packed
from daycast.sources.declarations import current_lines
from daycast.sources.store import read_latest
from daycast.streaming.declarations import GONE, DeclarationStream, current_rows, daily_view, declaration_rows, model_view

SCHEMA = "decl_no long, line_no int, revision int, acpt_date timestamp_ntz, key string, dclr_usd_prc string"


def test_amended_key_disappears_after_a_restart(spark, tmp_path):
    # Made-up declarations: all lines of key b are later amended to key a.
    def lines(key, first, revision):
        return [(first + i, 1, revision, dt.datetime(2018, 1, 1 + i, 9), key, str(10 + i % 7)) for i in range(21)]

    batches = [lines("a", 0, 0) + lines("b", 100, 0) + lines("c", 200, 0), lines("a", 100, 1)]
    window = Calendar.daily("2018-01-01", "2018-01-21")
    landing = f"{tmp_path}/landing"
    for number, rows in enumerate(batches):
        arriving = spark.createDataFrame(rows, SCHEMA)
        arriving.coalesce(1).write.parquet(f"{landing}/{number}")
        # A new object for each part, as after a restart.
        stream = DeclarationStream(f"{tmp_path}/state", window=window, horizon=3)
        stream.start(declaration_rows(spark, landing, arriving.schema)).awaitTermination()

    current = current_lines(spark.createDataFrame(sum(batches, []), SCHEMA)).selectExpr("key", "acpt_date as ts", "price as value")
    packed = prepared_packed(current, window, ["key"], "multiplicative")
    expected = {r.key: r.forecast for r in HW.fit_models(packed, ["key"], "multiplicative", 7, (0.3, 0.1, 0.1), 3).collect()}
    models = {r.key: r for r in model_view(spark, stream.model_dir).collect()}
    assert {k: m.status for k, m in models.items()} == {"a": "ok", "b": GONE, "c": "ok"}
    assert set(expected) == {"a", "c"}
    for key, forecast in expected.items():
        assert models[key].forecast == pytest.approx(forecast)
    assert models["b"].forecast is None
    assert {r.key for r in daily_view(spark, stream.daily_dir).select("key").distinct().collect()} == {"a", "c"}


def test_lines_that_move_back_and_late_old_revisions(spark, tmp_path):
    # Made-up declarations: line 1 moves to another day and back; line 2 gets its first revision last.
    at = lambda day: dt.datetime(2018, 1, day, 9)
    batches = [
        [(1, 1, 0, at(1), "a", "5"), (2, 1, 1, at(1), "a", "7")],
        [(1, 1, 1, at(2), "a", "6"), (1, 1, 1, at(2), "a", "6")],
        [(1, 1, 2, at(1), None, "8"), (2, 1, 0, at(3), "b", "1")],
    ]
    seen, landing = [], f"{tmp_path}/landing"
    for number, rows in enumerate(batches):
        arriving = spark.createDataFrame(rows, SCHEMA)
        arriving.coalesce(1).write.parquet(f"{landing}/{number}")
        stream = DeclarationStream(f"{tmp_path}/state")
        stream.start(declaration_rows(spark, landing, arriving.schema)).awaitTermination()
        seen.append({(r.key, r.day.day, r.lines, r.sum_value) for r in daily_view(spark, stream.daily_dir).collect()})
    # The late old revision of line 2 touches no day.
    last = read_latest(spark, stream.daily_dir, part="2")
    assert {(r.key, r.day.day) for r in last.collect()} == {("a", 1), ("a", 2), (None, 1)}
    assert seen == [{("a", 1, 2, 12.0)}, {("a", 1, 1, 7.0), ("a", 2, 1, 6.0)}, {("a", 1, 1, 7.0), (None, 1, 1, 8.0)}]


def test_lines_are_tracked_without_python(spark, capsys):
    current_rows(spark.createDataFrame([], SCHEMA)).explain()
    assert "Python" not in (plan := capsys.readouterr().out) and "Pandas" not in plan
