import uuid

import numpy as np

import pytest
from pyspark.sql import functions as F

from daycast.plans import holt_winters, ingest, runs
from daycast.session import shared_dir
from daycast.sources import declarations as decl
from daycast.sources.store import committed_parts, read_latest, write_version
from daycast.sources.tables import read_table


def _fresh(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))


def test_versions_replace_parts_atomically(spark):
    table = _fresh(spark, "store")
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id int, v string")
    write_version(a, table, part="1")
    write_version(a.where("id = 2"), table, part="2")
    write_version(a.where("id = 1").withColumn("v", F.lit("z")), table, part="1")
    got = _rows(read_latest(spark, table), ["id", "v"])
    assert got == [(1, "z"), (2, "y")]


def test_upsert_equals_ingest(spark, sf0001):
    merged = ingest.declaration_upsert(spark, sf0001, _fresh(spark, "upsert"))
    direct = ingest.current(spark, sf0001)
    cols = ["decl_no", "line_no", "revision", "price", "usable"]
    assert _rows(merged, cols) == _rows(direct, cols)


def test_upsert_laws(spark, sf0001):
    raw = read_table(spark, sf0001, "declarations")
    early = raw.where(F.col("loaded_at") < F.lit("2018-01-01 00:00:00").cast("timestamp_ntz"))
    late = raw.where(F.col("loaded_at") >= F.lit("2018-01-01 00:00:00").cast("timestamp_ntz"))
    base = decl.ingest(early)
    once = decl.upsert(base, late)
    twice = decl.upsert(once, late)
    swapped = decl.upsert(decl.ingest(late), early)
    cols = ["decl_no", "line_no", "revision", "price"]
    assert _rows(once, cols) == _rows(twice, cols) == _rows(swapped, cols)


def test_ingest_ignores_its_own_repeats(spark, sf0001):
    raw = read_table(spark, sf0001, "declarations")
    cols = ["decl_no", "line_no", "revision", "price", "usable"]
    assert _rows(decl.ingest(raw), cols) == _rows(decl.ingest(raw.unionByName(raw)), cols)


def test_run_table_rewrite_keeps_one_row_per_step(spark, sf0001):
    table = _fresh(spark, "runs")
    runs.write_run(spark, sf0001, 1001, table)
    runs.write_run(spark, sf0001, 1004, table)
    runs.write_run(spark, sf0001, 1001, table)
    stored = runs.stored_run(spark, table, "forecasts")
    counts = stored.groupBy("run_id", "key", "step").count()
    assert counts.where("count > 1").count() == 0
    assert {r[0] for r in stored.select("run_id").distinct().collect()} == {1001, 1004}
    diag = runs.stored_run(spark, table, "diagnostics")
    assert diag.groupBy("run_id", "key").count().where("count > 1").count() == 0


def test_both_model_kinds_share_the_run_table(spark, sf0001, monkeypatch):
    table = _fresh(spark, "kinds")
    written = runs.forecast_table_write(spark, sf0001, table, run_id=1003)
    before = _rows(written, ["key", "step", "forecast"])
    assert before and written.where("alpha is not null").count() == 0
    runs.write_run(spark, sf0001, 1001, table)
    diagnostics = runs.stored_run(spark, table, "diagnostics").where("status = 'ok'")
    assert diagnostics.where("run_id = 1003 and (p is null or alpha is not null)").count() == 0
    assert diagnostics.where("run_id = 1001 and (p is not null or alpha is null)").count() == 0
    # A writer that stops before its commit leaves the old forecasts and diagnostics.
    monkeypatch.setattr(runs, "write_version", lambda df, *_, **__: df.count() and (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        runs.write_run(spark, sf0001, 1003, table)
    stored = runs.stored_run(spark, table, "forecasts").where("run_id = 1003")
    assert _rows(stored, ["key", "step", "forecast"]) == before


def test_resume_after_stop_equals_uninterrupted(spark, sf0001):
    state = _fresh(spark, "resume")
    with pytest.raises(runs.Stopped):
        runs.resumable_predict(spark, sf0001, state, buckets=4, stop_after=2)
    first = read_latest(spark, f"{state}/forecasts")
    before = _rows(first, ["key", "step", "forecast", "alpha"])
    resumed = runs.resumable_predict(spark, sf0001, state, buckets=4)
    after = _rows(resumed, ["key", "step", "forecast", "alpha"])
    assert set(before) <= set(after)
    whole = _rows(holt_winters.holt_winters_predict(spark, sf0001), ["key", "step", "forecast", "alpha"])
    assert [r[:2] for r in after] == [r[:2] for r in whole]
    # Daily sums may add in another order; values agree to rounding.
    assert np.allclose([r[2:] for r in after], [r[2:] for r in whole], rtol=1e-9)


def test_bad_requests_fail_before_any_job(spark, sf0001):
    with pytest.raises(ValueError):
        runs.request_by_id(spark, sf0001, 1013)


def test_concurrent_writers(spark):
    from concurrent.futures import ThreadPoolExecutor

    table = _fresh(spark, "concurrent")

    def write(i):
        write_version(spark.createDataFrame([(i, f"v{i}")], "id int, v string"), table, part=str(i))

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, range(6)))
    assert _rows(read_latest(spark, table), ["id", "v"]) == [(i, f"v{i}") for i in range(6)]


def test_commit_records_need_no_python_worker(spark, monkeypatch):
    table = _fresh(spark, "store")
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *args, **kwargs: pytest.fail("rows sent from Python"))
    write_version(spark.range(3), table, part="a")
    assert committed_parts(spark, table) == {"a"}
    assert read_latest(spark, table).count() == 3
