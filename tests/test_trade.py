"""Trade-order job: stages against equivalent SQL, masking laws, ETL and repair behaviour."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from finloom.functions.columns import mask_half
from finloom.plans import trade
from tests.compare import assert_same
from tests.conftest import duck_for


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_stages_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    con = duck_for(base)
    assert_same(trade.trade_dedup(spark, base), con, trade.TRADE_DEDUP_SQL)
    assert_same(trade.trade_mask(spark, base), con, trade.TRADE_MASK_SQL)
    assert_same(trade.trade_quality(spark, base), con, trade.TRADE_QUALITY_SQL)


def test_mask_examples_and_idempotence(spark):
    # Made-up values for the test, accented text included.
    values = ["ORD0000000001", "BUY", "SELL", "A", "", None, "Éloïse"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(mask_half(F.col("v")).alias("v"))
    twice = once.select(mask_half(F.col("v")).alias("v"))
    got = [r.v for r in once.collect()]
    assert got == ["ORD000*******", "B**", "SE**", "*", "", None, "Élo***"]
    assert [r.v for r in twice.collect()] == got


def test_etl_adds_scaled_columns_and_consecutive_ids(spark, sf001):
    out = trade.trade_etl(spark, sf001)
    for c in ("quantity_zscore", "order_price_minmax", "volume_category", "row_id"):
        assert c in out.columns
    n = out.count()
    ids = out.agg(F.min("row_id"), F.max("row_id"), F.countDistinct("row_id")).first()
    assert tuple(ids) == (1, n, n)
    assert out.where(F.col("order_id").isNull() | F.col("exchange").isNull()).count() == 0


def test_read_auto_refuses_other_formats(spark, tmp_path):
    from finloom.sources.files import read_auto
    with pytest.raises(ValueError):
        read_auto(spark, str(tmp_path / "orders.xlsx"), allowed=("json", "parquet"))


def test_final_and_curation(spark, sf001):
    report = {r.check: r for r in trade.trade_final(spark, sf001).collect()}
    assert report["referential_integrity"].violations_after == 0
    published = trade.trade_curation(spark, sf001)
    assert published.count() > 0
    assert published.where(F.col("order_id").isNotNull()
                           & ~F.col("order_id").endswith("*")).count() == 0


def test_profile_of_json_orders_votes_raw_values(spark, tmp_path):
    import json
    # Made-up order records for the test; quantity is mostly a number, once a text.
    records = [{"order_id": "O1", "quantity": 5, "order_price": 1.5},
               {"order_id": "O2", "quantity": "7", "order_price": 2},
               {"order_id": "O3", "quantity": 9, "order_price": None}]
    path = tmp_path / "orders.json"
    path.write_text("\n".join(json.dumps(r) for r in records))
    p, raw = trade.profile_orders(spark, str(path))
    types = {c["column_name"]: c["inferred_type"] for c in p.columns}
    assert dict(raw.dtypes)["quantity"] == "string"
    assert types["quantity"] == "integer" and types["order_id"] == "string"
    array_path = tmp_path / "orders_array.json"
    array_path.write_text(json.dumps(records, indent=2))
    p2, _ = trade.profile_orders(spark, str(array_path))
    assert {c["column_name"]: c["inferred_type"] for c in p2.columns}["quantity"] == "integer"


def test_published_scales_follow_from_the_published_orders(spark, sf001):
    rows = [r.asDict() for r in trade.trade_curation(spark, sf001).collect()]
    for column in ("quantity", "execution_price"):
        values = np.array([r[column] for r in rows], float)
        expected = (values - values.mean()) / values.std()
        assert np.allclose([r[f"{column}_zscore"] for r in rows], expected, atol=1e-4)
        assert min(r[f"{column}_minmax"] for r in rows) == 0 and max(r[f"{column}_minmax"] for r in rows) == 1
