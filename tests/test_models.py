"""Price-model jobs: split stability, screen, least squares optimality and metric identities."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from finloom.operators import features as feat
from finloom.plans import model_jobs as J


def test_split_is_stable_and_balanced(spark):
    keys = spark.range(0, 20000).select(F.lit("SYM").alias("symbol"),
                                        F.format_string("ORD%010d", "id").alias("order_id"))
    a = keys.select("order_id", feat.split_assignment().alias("s"))
    b = keys.repartition(7).select("order_id", feat.split_assignment().alias("s"))
    assert a.exceptAll(b).isEmpty()
    shares = {r.s: r["count"] / 20000 for r in a.groupBy("s").count().collect()}
    assert abs(shares["train"] - 0.70) < 0.01 and abs(shares["test"] - 0.15) < 0.01


def test_time_features_parse_rules(spark):
    rows = [("2024-07-01 09:30:15",), ("2024/07/06 23:05",), ("2024-13-01 10:00:00",),
            ("2024-07-01 25:00:00",), ("",), ("not recorded",), (None,)]
    df = spark.createDataFrame([(r[0], r[0], r[0], "S", "O") for r in rows],
                               "timestamp string, order_time string, execution_time string, "
                               "symbol string, order_id string")
    got = [(r.timestamp_hour, r.timestamp_day, r.timestamp_month)
           for r in feat.time_features(df).collect()]
    assert got[0] == (9, 0, 7) and got[1] == (23, 5, 7)
    assert all(g == (None, None, None) for g in got[2:])


def test_each_time_text_is_parsed_once(spark):
    df = spark.createDataFrame([("2024-07-01 09:30:15",) * 3 + ("S", "O")],
                               "timestamp string, order_time string, execution_time string, symbol string, order_id string")
    plan = feat.time_features(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("make_timestamp_ntz") + plan.lower().count("maketimestampntz") == len(feat.TIME_COLUMNS)


def test_codes_sorted_with_unknown_reserved(spark):
    df = spark.createDataFrame([("MARKET",), ("LIMIT",), ("STOP",), (None,)], "order_type string")
    model = feat.fit_codes(df, ["order_type"])
    coded = {r.order_type: r.order_type_encoded for r in feat.apply_codes(df, model).collect()}
    assert coded == {"MARKET": 1, "LIMIT": 0, "STOP": 3, None: 2}
    unseen = spark.createDataFrame([("ICEBERG",)], "order_type string")
    assert feat.apply_codes(unseen, model).first().order_type_encoded == 4


def test_linear_model_needs_no_other(spark, sf0001, tmp_path):
    """Coefficients are there without a leaderboard, which would take four more models."""
    spark.read.parquet(f"{sf0001}/trade_orders.parquet").write.parquet(str(tmp_path / "trade_orders.parquet"))
    terms = J.train_linear(spark, str(tmp_path))
    assert terms.where("term = 'intercept'").count() == 1
    assert J._saved_table(spark, J._store(spark, str(tmp_path), "leaderboard")) is None


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    board = J.price_model_train(spark, sf0001)
    return sf0001, {r.model: r for r in board.collect()}


def test_linear_is_least_squares(spark, trained):
    base, _ = trained
    terms = dict((r.term, r.coefficient) for r in J.train_linear(spark, base).collect())
    data = J.load_model_data(spark, base)
    rows = data.part("train").select(feat.TARGET, *data.features).toPandas().astype(float)
    X = np.column_stack([rows[data.features].to_numpy(), np.ones(len(rows))])
    y = rows[feat.TARGET].to_numpy()
    ours = np.array([terms[f] for f in data.features] + [terms["intercept"]])
    best, *_ = np.linalg.lstsq(X, y, rcond=None)
    sse = lambda b: float(((X @ b - y) ** 2).sum())
    assert sse(ours) <= sse(best) * (1 + 1e-6)


def test_metric_identities(spark, trained):
    base, _ = trained
    m = J.regression_metrics(spark, base).first()
    assert m.accuracy == pytest.approx(100 - m.error_pct)
    scored = J.price_model_score(spark, base)
    rows = scored.collect()
    assert rows and rows[0].mean_abs_error == pytest.approx(np.mean([r.abs_error for r in rows]))
    assert m.mae == pytest.approx(rows[0].mean_abs_error)
    assert m.error_pct == pytest.approx(100 * m.mae / np.mean([r.Actual for r in rows]))
    hist = J.residual_summary(spark, base).collect()
    assert len(hist) == 30 and sum(r["count"] for r in hist) == len(rows)
    noise = J.noise_robustness(spark, base).first()
    assert noise.clean_rmse == pytest.approx(m.rmse)
    assert noise.change_pct == pytest.approx(100 * (noise.noisy_rmse - noise.clean_rmse) / noise.clean_rmse)


def test_tuning_compare_and_roundtrip(spark, trained):
    base, _ = trained
    grid = J.tune_model(spark, base).collect()
    assert sum(r.chosen for r in grid) == 1
    assert min(grid, key=lambda r: r.cv_mse).chosen
    cmp = J.compare_models(spark, base).first()
    assert cmp.improvement_pct == pytest.approx(
        100 * (cmp.baseline_rmse - cmp.model_rmse) / cmp.baseline_rmse)
    trip = J.model_roundtrip(spark, base).first()
    assert trip.same_predictions and trip.version == "1.0"
    assert trip.rmse == pytest.approx(J.regression_metrics(spark, base).first().rmse)
