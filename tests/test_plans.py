"""Physical-plan checks: no Python UDF anywhere, time filters reach the Parquet scan, only the
needed columns are read, and the corridor aggregate has a partial step before its shuffle."""

from __future__ import annotations

import pytest

from farebox.plans import analytics, registry

SKIP = {"stream_od_totals", "stream_hourly_totals", "stream_booking_to_tickets"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(registry.JOBS) - SKIP))
def test_no_python_udf(name, spark, sf0001):
    plan = _plan(registry.JOBS[name](spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, (name, node)


def test_time_filter_is_pushed_and_columns_pruned(spark, sf0001):
    df = analytics.stop_demand_for_window(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in plan
    assert "ReadSchema: struct<from_stop:string,to_stop:string,time:timestamp_ntz,passenger_count:bigint>" in plan


def test_corridor_aggregate_is_partial_before_shuffle(spark, sf0001):
    plan = _plan(analytics.od_matrix(spark, sf0001))
    assert "partial_sum" in plan
    assert "route_id" not in plan.split("ReadSchema:")[1].split("\n")[0]
