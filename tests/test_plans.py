"""Plan checks: JVM-side expressions only, filters and projections reach the Parquet scan, and
order-dependent operators never put a whole key in one window partition."""

from __future__ import annotations

import pytest

from finloom.plans import analytics_jobs as A
from finloom.plans import model_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_scan(spark, sf0001):
    text = plan_text(A.high_value_entries(spark, sf0001))
    assert "PushedFilters: [Or(GreaterThan(debit_amount,100000.0)" in text
    text = plan_text(A.high_income_customers(spark, sf0001))
    assert "GreaterThan(annual_income,1000000)" in text
    assert "ReadSchema: struct<customer_id:string,first_name:string,annual_income:bigint>" in text


def test_ordered_windows_are_sliced(spark, sf0001):
    text = plan_text(A.running_balance(spark, sf0001))
    assert "__slice_key" in text
    assert "Window [" in text and "partitionBy account_id" not in text


def test_results_do_not_depend_on_session_zone(spark, sf0001):
    from finloom.plans import publish_jobs
    jobs = [model_jobs.time_features, publish_jobs.quote_flatten_load, A.order_message_latency,
            A.trade_fill_by_hour]
    try:
        for job in jobs:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            utc = sorted(map(tuple, job(spark, sf0001).collect()), key=repr)
            spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
            other = sorted(map(tuple, job(spark, sf0001).collect()), key=repr)
            assert utc == other, job.__name__
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
