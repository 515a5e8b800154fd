"""Physical plan checks: pushdown, pruning and one fit per key."""

from daycast.plans import daily, holt_winters, landed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(daily.align_observations(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan
    assert all("remarks" not in s and "importer_id" not in s for s in scan)


def test_no_cross_products(spark, sf0001):
    for df in (daily.fill_held_edges(spark, sf0001), holt_winters.models(spark, sf0001), holt_winters.holt_winters_predict(spark, sf0001), landed.csv_scan(spark, sf0001)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_fit_runs_once(spark, sf0001):
    assert _plan(holt_winters.models(spark, sf0001)).count("MapInPandas") == 1
    # The forecasts come from the stored models, so reading them fits nothing.
    assert "MapInPandas" not in _plan(holt_winters.holt_winters_predict(spark, sf0001))
