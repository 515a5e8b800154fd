import numpy as np
import pytest

from daycast.functions.calendar import Calendar
from daycast.operators import holt_winters as HW
from daycast.operators.fill import check_fill
from daycast.operators.series import check_model_type
from daycast.plans import landed
from daycast.session import shared_dir
from daycast.sources.sinks import read_lines


def test_bad_arguments_fail_before_any_job(spark):
    packed = spark.createDataFrame([], "key string, values array<double>, status string")
    with pytest.raises(ValueError):
        landed.check_model_name("ariam")
    with pytest.raises(ValueError):
        landed.check_model_name("HoltWinters")
    with pytest.raises(ValueError):
        check_model_type("bogus")
    with pytest.raises(ValueError):
        check_fill("spline")
    with pytest.raises(ValueError):
        HW.fit_models(packed, ["key"], "additive", 0, "fit", 31)
    with pytest.raises(ValueError):
        HW.fit_models(packed, ["key"], "additive", 7, "fit", 0)
    with pytest.raises(ValueError):
        HW.fit_models(packed, ["key"], "additive", 7, (0.3, 1.5, 0.1), 31)
    with pytest.raises(ValueError):
        Calendar.daily("2018-06-30", "2018-01-01")
    assert check_model_type(" Multiplicative ") == "multiplicative"


def test_batch_text_reads_back_as_the_rows(spark, sf0001):
    prefix = f"{shared_dir(spark)}/batch-test-"
    rows, path = landed.batch_forecast_to_text(spark, sf0001, prefix)
    want = {(r.key or "", str(r.day), r.forecast) for r in rows.collect()}
    got = set()
    for r in read_lines(spark, path).collect():
        key, day, value = r.line.rsplit(",", 2)
        got.add((key, day, float(value)))
    assert got == want and len(want) > 0
    with pytest.raises(Exception):
        # The folder name carries the run time; writing the same folder again fails.
        rows.select("key").write.mode("errorifexists").text(path)
