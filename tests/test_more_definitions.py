"""More jobs against brute-force evaluations on the real tables."""

import csv
import datetime as dt
import math
import re

import numpy as np
import pandas as pd
from daycast.plans import  daily, holt_winters, ingest, landed, runs
from daycast.sources.declarations import current_lines
from daycast.sources.tables import read_table
from tests.test_properties import brute_fill, scalar_holt_winters


def _price(text):
    if text is None:
        return None
    s = text.strip()
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return float(s)
    return {"Infinity": math.inf, "-Infinity": -math.inf}.get(s)


def _time(text):
    for pattern, fmt in ((r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"), (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d")):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def test_csv_scan_against_csv_module(spark, sf001):
    lines = read_table(spark, sf001, "landed_csv").toPandas().sort_values(["file_name", "line_no"])
    want, bad = {}, {}
    for name, group in lines.groupby("file_name"):
        header = None
        for no, line in zip(group.line_no, group.line):
            text = line[:-1] if line.endswith("\r") else line
            if no == 1:
                header = next(csv.reader([text.lstrip("﻿")]))
                continue
            if text == "":
                continue
            fields = next(csv.reader([text]))
            if len(fields) != 3:
                bad[(name, no)] = "field_count"
                continue
            row = dict(zip(header, fields))
            t = row["ACPT_DATE"]
            ts = _time(t) if t else None
            if t and ts is None:
                bad[(name, no)] = "bad_time"
            want[(name, no)] = (ts, row["key"] or None, _price(row["DCLR_USD_PRC"]))
    got = {(r.file_name, r.line_no): (r.acpt_date, r.key, r.price) for r in landed.csv_scan(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k, (ts, key, price) in want.items():
        g = got[k]
        assert g[0] == ts and g[1] == key
        assert (price is None and g[2] is None) or g[2] == price
    got_bad = {(r.file_name, r.line_no): r.reason for r in landed.csv_quarantine(spark, sf001).collect()}
    assert got_bad == bad


def test_request_run_equals_its_job(spark, sf0001):
    out = runs.batch_forecast_runs(spark, sf0001).toPandas()
    valid = runs.run_settings_check(spark, sf0001).toPandas()
    assert set(out.run_id) <= set(valid[valid.valid].run_id)
    assert out.groupby(["run_id", "key", "step"], dropna=False).size().max() == 1
    mine = out[out.run_id == 1001].drop(columns="run_id").fillna({"key": "<null>"})
    job = holt_winters.holt_winters_predict(spark, sf0001).toPandas().fillna({"key": "<null>"})
    m = mine.merge(job, on=["key", "step"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert np.allclose(m.forecast_x, m.forecast_y, rtol=1e-7)


def test_two_column_keys_against_pandas(spark, sf0001):
    got = holt_winters.multi_column_key_forecast(spark, sf0001).toPandas()
    cur = current_lines(read_table(spark, sf0001, "declarations"), ["acpt_date", "hs_code", "origin", "price"]).toPandas()
    cur = cur[(cur.acpt_date >= "2018-01-01") & (cur.acpt_date < "2018-07-01")]
    cur["t"] = (cur.acpt_date.dt.normalize() - pd.Timestamp("2018-01-01")).dt.days
    checked = 0
    for (hs, origin), g in cur.groupby(["hs_code", "origin"], dropna=False):
        daily_sum = g.groupby("t").price.apply(lambda s: s.sum() if s.notna().any() else None)
        ys = [daily_sum.get(t) for t in range(181)]
        ys = [None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v) for v in ys]
        filled = brute_fill(ys, "linear", True)
        if any(v is None for v in filled) or any(not math.isfinite(v) or v <= 0 for v in filled):
            continue
        _, fc = scalar_holt_winters(filled, 7, True, 0.3, 0.1, 0.1, 31)
        mask = (got.hs_code.isna() if pd.isna(hs) else got.hs_code == hs) & (got.origin.isna() if pd.isna(origin) else got.origin == origin)
        rows = got[mask].sort_values("step")
        assert len(rows) == 31
        assert np.allclose(rows.forecast, fc, rtol=1e-7)
        checked += 1
    assert checked > 0


def test_uniform_index_spans_the_observed_days(spark, sf0001):
    idx = daily.uniform_index(spark, sf0001).toPandas()
    days = ingest.key_day_reducers(spark, sf0001).toPandas().day
    assert idx.day.min() == days.min() and idx.day.max() == days.max()
    assert list(idx.t) == list(range(len(idx))) and len(idx) == (days.max() - days.min()).days + 1
