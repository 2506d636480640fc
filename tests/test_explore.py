"""Exploration statistics against equivalent SQL and brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from finloom.operators import explore
from finloom.plans import model_jobs as J
from tests.compare import assert_same
from tests.conftest import duck_for


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_describe_and_histogram_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    con = duck_for(base)
    assert_same(J.describe_numeric(spark, base), con, J.DESCRIBE_NUMERIC_SQL)
    assert_same(J.histogram(spark, base), con, J.HISTOGRAM_SQL)


def test_exact_quantiles_match_numpy(spark):
    values = [5.0, 1.0, 3.0, 3.0, 10.0, None, -2.0, 7.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r.p: r.value for r in explore.exact_quantiles(df, ["x"], [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    clean = np.array([v for v in values if v is not None])
    for p, v in got.items():
        assert v == pytest.approx(np.quantile(clean, p))


def test_missing_report_counts_nan_not_blank(spark):
    df = spark.createDataFrame([(1.0, "", None), (float("nan"), "a", None), (None, None, 1)],
                               "d double, s string, i long")
    got = [(r.column_name, r.missing) for r in explore.missing_report(df).collect()]
    assert got == [("d", 2), ("i", 2), ("s", 1)]


def test_correlation_matrix_symmetry_and_constants(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0), (None, 1.0, 5.0)],
                               "a double, b double, c double")
    got = {(r.column_a, r.column_b): r.corr for r in explore.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "a")] == pytest.approx(1.0)
    assert got[("a", "b")] == pytest.approx(got[("b", "a")])
    assert got[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1])
    assert got[("a", "c")] is None and got[("c", "c")] is None


def test_histogram_constant_column_and_closed_last_bin(spark):
    df = spark.createDataFrame([(4.0, 0.0), (4.0, 10.0), (4.0, 5.0)], "k double, v double")
    rows = {(r.column_name, r.bin): r for r in explore.histogram(df, ["k", "v"], bins=10).collect()}
    assert rows[("k", 5)]["count"] == 3 and rows[("k", 0)].lower == 3.5
    assert rows[("v", 9)]["count"] == 1 and rows[("v", 9)].upper == 10.0
    assert sum(r["count"] for (c, _), r in rows.items() if c == "v") == 3


def test_approx_quartile_caps_within_rank_error(spark, sf001):
    out = {r.column_name: r for r in J.approx_quartile_caps(spark, sf001).collect()}
    orders = spark.read.parquet(f"{sf001}/trade_orders.parquet")
    for c, r in out.items():
        values = sorted(v[0] for v in orders.select(F.col(c).cast("double")).where(F.col(c).isNotNull()
                                                                                  & ~F.isnan(F.col(c).cast("double"))).collect())
        n = len(values)
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            ranks = [i for i, v in enumerate(values) if v == q]
            assert ranks, (c, q)
            assert min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n + 1
        assert r.lower == pytest.approx(r.q1 - 1.5 * (r.q3 - r.q1))
        outside = sum(1 for v in values if v < r.lower or v > r.upper)
        assert r.capped == outside


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_values_lie_between_the_edges_of_their_bins(spark, request, folder):
    base = request.getfixturevalue(folder)
    bins = J.histogram(spark, base).collect()
    for column in ("quantity", "order_price"):
        values = [r[0] for r in spark.read.parquet(f"{base}/trade_orders.parquet").select(column).collect() if r[0] is not None]
        for b in (b for b in bins if b.column_name == column):
            inside = sum(b.lower <= v < b.upper or (b.bin == 49 and v == b.upper) for v in values)
            assert b["count"] == inside, (column, b.bin)
