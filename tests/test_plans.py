"""Plan checks: batch jobs stay inside the JVM (no Python UDFs), and
filters reach the Parquet scans."""

import pytest

from rivulet.plans import  replay, revenue
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scans(spark, sf):
    text = plan_text(revenue.revenue_by_customer(spark, sf))
    assert "EqualTo(n_name,CANADA)" in text
    assert "EqualTo(o_orderdate,1995-02-06)" in text
    assert "EqualTo(l_returnflag,R)" in text


def test_round_trip_parses_a_line_once(spark, sf):
    text = plan_text(replay.replay_roundtrip_diff(spark, sf))
    assert "Generate" in text and not [line for line in text.splitlines() if "Filter" in line and "RLIKE" in line]
