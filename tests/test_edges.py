"""Edge values: cell classes, population deviation, profile ids, fences, scores, spread limit,
audit score, empty, all-null and constant columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from finloom.functions.columns import classify_text
from finloom.operators import analytics as A
from finloom.operators.clean import cap_iqr, iqr_fences
from finloom.operators.explore import describe_numeric, histogram
from finloom.operators.profile import profile, profile_id


def test_cell_classes(spark):
    df = spark.createDataFrame([("12",), ("1.5",), ("",), ("2024-01-05",), (None,), (" -3 ",),
                                ("NaN",), ("1e3",)], "v string")
    got = [r[0] for r in df.select(classify_text(F.col("v"))).collect()]
    assert got == ["integer", "double", "null", "string", "null", "integer", "string", "double"]


def test_population_deviation_and_empty_profile(spark):
    p = profile(spark.createDataFrame([(1,), (2,), (3,), (4,)], "x long"))
    assert p.columns[0]["mean"] == 2.5 and p.columns[0]["stddev"] == pytest.approx(1.1180, abs=1e-4)
    empty = profile(spark.createDataFrame([], "x string, y double"))
    assert empty.row_count == 0 and all(c["mean"] is None for c in empty.columns)


def test_profile_id():
    assert profile_id("s3://bucket/raw/trade_orders.json") == "Tradeorders_Profile_001"


def test_iqr_capping(spark):
    lo, hi = iqr_fences(10.0, 20.0)
    df = spark.createDataFrame([(-10.0,), (15.0,), (50.0,), (None,)], "x double")
    got = [r.x for r in cap_iqr(df, {"x": (lo, hi)}).collect()]
    assert got == [-5.0, 15.0, 35.0, None]


def test_audit_score_example(spark):
    df = spark.createDataFrame([(1, 8.574, 0.4, 0.5, 1.0)],
                               "LOCATION_ID long, Inherent_Risk double, CONTROL_RISK double, "
                               "Detection_Risk double, Audit_Risk double")
    assert A.audit_risk_score(df).first().audit_risk_score == pytest.approx(1.7148)


def test_all_null_and_constant_columns(spark):
    df = spark.createDataFrame([(None, 5.0), (None, 5.0), (None, 5.0)], "a double, b double")
    desc = {r.column_name: r for r in describe_numeric(df, ["a", "b"]).collect()}
    assert desc["a"]["count"] == 0 and desc["a"].missing == 3 and desc["a"].q50 is None
    assert desc["b"].std == 0.0 and desc["b"].q25 == 5.0
    bins = histogram(df, ["a", "b"], bins=4).collect()
    assert {r.column_name for r in bins} == {"b"} and sum(r["count"] for r in bins) == 3
