"""Catalog registration, listings, governed extracts, publishing round trips and streams."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from finloom.plans import publish_jobs as P
from finloom.streaming.messages import decode


def test_format_publish_round_trips(spark, sf001):
    rows = {r.format: r for r in P.format_publish(spark, sf001).collect()}
    n = spark.read.parquet(f"{sf001}/ledger.parquet").count()
    assert set(rows) == {"parquet", "orc", "json", "csv"}
    assert all(r.rows_read == n and r.columns_read == 13 and r.same_values for r in rows.values())


def test_fingerprint_agrees_with_except_all(spark, odd_dir):
    ledger = spark.read.parquet(f"{odd_dir}/ledger.parquet")
    changed = ledger.withColumn("balance", F.when(F.col("entry_id") == F.lit("LED0000000005"),
                                                  F.lit(-1.0)).otherwise(F.col("balance")))
    dropped_copy = ledger.exceptAll(ledger.limit(1)).unionByName(ledger.limit(1)).unionByName(ledger.limit(1))
    fp = P.multiset_fingerprint
    assert fp(ledger.repartition(3)) == fp(ledger)
    assert fp(changed) != fp(ledger)
    assert fp(dropped_copy) != fp(ledger)


def test_partition_filter_prunes(spark, sf001):
    P.partitioned_publish(spark, sf001)
    from finloom.plans.common import run_folder
    path = run_folder(spark, "publish", sf001, "orders_by_symbol")
    plan = spark.read.parquet(path).where(F.col("symbol") == "VRDX.XN")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(symbol" in plan


def test_decode_keeps_malformed_apart(spark):
    # Made-up messages for the test, including truncated and empty ones.
    rows = [(0, 1, '{"order_id": "ORD1", "symbol": "AAA", "quantity": 5}'),
            (0, 2, '{"order_id": "ORD2", "symbol": "BBB", "note": "x"'),
            (1, 3, ''), (1, 4, '{"symbol": "CCC"}'), (1, 5, '[1, 2]'), (1, 6, None)]
    df = spark.createDataFrame(rows, "partition int, offset long, value string")
    got = sorted((r.offset, r.is_valid, r.order.order_id if r.order else None)
                 for r in decode(df).collect())
    assert [g[1] for g in got] == [True, False, False, True, False, False]
    assert got[0][2] == "ORD1" and got[3][2] is None


def test_decoder_restart_adds_no_duplicates(spark, sf001, tmp_path):
    from finloom.streaming.messages import decode_stream
    messages = spark.read.parquet(f"{sf001}/order_messages.parquet")
    staged = tmp_path / "staged"
    messages.repartition(3).write.parquet(str(staged))
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    landing = tmp_path / "landing"
    landing.mkdir()
    out, bad, ckpt = (str(tmp_path / n) for n in ("out", "bad", "ckpt"))
    assert decode_stream(spark, str(landing), out, bad, ckpt).count() == 0
    shutil.copy(staged / files[0], landing / files[0])
    decode_stream(spark, str(landing), out, bad, ckpt)
    for f in files[1:]:
        shutil.copy(staged / f, landing / f)
    decode_stream(spark, str(landing), out, bad, ckpt)
    final = decode_stream(spark, str(landing), out, bad, ckpt)
    good = spark.read.parquet(str(tmp_path / "out")).drop("batch")
    quarantined = spark.read.parquet(bad).count()
    assert final.count() == good.count()
    assert final.count() + quarantined == messages.count()
