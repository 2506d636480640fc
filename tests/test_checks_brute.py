"""Checks, profiles and feature screens against values worked out by hand on small built tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from finloom.operators import features as feat
from finloom.operators.profile import PII_NAME_WORDS_EXTENDED, profile

BARS = "symbol string, date string, open string, high string, low string, close string, volume string"


def test_trade_profile_flags_free_text(spark):
    # Made-up rows for the test; the note column holds long free text.
    df = spark.createDataFrame([("O1", "BUY", "short", 1.0), ("O2", "SELL", "a long free text note here", None)],
                               "order_id string, side string, note string, price double")
    p = profile(df, pii_words=PII_NAME_WORDS_EXTENDED, content_pii=True)
    assert p.pii_columns == ["order_id", "side", "note"]
    cols = {c["column_name"]: c for c in p.columns}
    assert cols["price"]["missing"] == 1 and cols["price"]["mean"] == 1.0


def test_leakage_screen_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=200)
    rows = [(float(a), float(2 * a + 0.01 * b), float(b), 3.0)
            for a, b in zip(x, rng.normal(size=200))]
    df = spark.createDataFrame(rows, "target double, leak double, noise double, flat double")
    out = {r.feature: r for r in feat.leakage_screen(df, ["leak", "noise", "flat"], "target").collect()}
    assert out["leak"].abs_corr == pytest.approx(abs(np.corrcoef([r[0] for r in rows], [r[1] for r in rows])[0, 1]))
    assert out["leak"].dropped and not out["noise"].dropped
    assert out["flat"].abs_corr is None and out["flat"].rank == 3 and not out["flat"].dropped


def test_model_table_layout(spark, sf0001):
    from finloom.plans import model_jobs
    table = model_jobs.price_features(spark, sf0001)
    assert table.columns[:3] == ["symbol", "order_id", "execution_price"]
    assert len(table.columns) == 3 + 17 and "order_price" not in table.columns
    assert dict(table.dtypes)["timestamp_hour"] == "int" and dict(table.dtypes)["volume"] == "bigint"
    meta = model_jobs.feature_metadata(spark, sf0001).collect()
    assert {r.version for r in meta} == {"1.0"} and len(meta) <= 17


def test_json_type_votes(spark, tmp_path):
    from finloom.operators.profile import json_types
    # Made-up records for the test, with mixed value types and a broken line.
    lines = ['{"a": 1, "b": "x", "c": [1, 2], "d": true}',
             '{"a": "2", "b": null, "c": [3], "d": false}',
             '{"a": 3.5, "b": "y", "e": {"k": 1}}',
             '{"a": 4, "b": "z"',
             '{"a": 5, "b": 1.5}']
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = {r.column_name: (r.inferred_type, r["values"]) for r in json_types(df).collect()}
    assert got["a"] == ("integer", 4)
    assert got["b"] == ("string", 4)
    assert got["c"][0] == "array" and got["d"][0] == "boolean"
    assert got["e"][0] == "null"
    arrays = spark.createDataFrame([("[" + ",".join(lines[:3]) + "]",)], "value string")
    assert {r.column_name: r.inferred_type for r in json_types(arrays, arrays=True).collect()}["c"] == "array"
