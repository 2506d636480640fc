"""Readers and writers: JSON in both layouts, CSV, ORC, suffix dispatch, fallbacks, quote documents."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from finloom.sources import files
from finloom.sources.quotes import flatten_quotes

SCHEMA = "id bigint, name string, price double"
ROWS = [(1, "a", 1.5), (2, None, None), (2, None, None), (3, "", -0.25)]


def test_json_array_and_lines_read_alike(spark, tmp_path):
    array_file = tmp_path / "orders.json"
    array_file.write_text(json.dumps([{"id": 1, "name": "a"}, {"id": 2, "name": None}], indent=2))
    lines_dir = tmp_path / "lines"
    df = spark.createDataFrame(ROWS, SCHEMA)
    files.write_json(df, str(lines_dir))
    a = files.read_json(spark, str(array_file))
    assert sorted(r.id for r in a.collect()) == [1, 2]
    back = files.read_json(spark, str(lines_dir), schema=df.schema)
    assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()
    assert "name" in spark.read.text(str(lines_dir)).first()[0]


def test_csv_orc_and_multi_targets(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    targets = [(f, str(tmp_path / f)) for f in ("parquet", "orc", "csv", "json")]
    files.write_multi(df, targets)
    csv = files.read_csv(spark, str(tmp_path / "csv"), schema=df.schema)
    assert csv.columns == ["id", "name", "price"] and csv.count() == 4
    assert files.read_csv(spark, str(tmp_path / "csv"), infer_types=True).dtypes[0][1] == "int"
    orc = spark.read.orc(str(tmp_path / "orc"))
    assert orc.exceptAll(df).isEmpty()


def test_read_auto_dispatch_and_refusal(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    df.write.parquet(str(tmp_path / "t.parquet"))
    assert files.read_auto(spark, str(tmp_path / "t.parquet")).count() == 4
    with pytest.raises(ValueError):
        files.read_auto(spark, str(tmp_path / "t.parquet"), allowed=("json",))
    with pytest.raises(ValueError):
        files.format_of("data.xlsx")


def test_read_table_falls_back_to_csv(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    files.write_csv(df, str(tmp_path / "fallback"))
    out = files.read_table(spark, "no_such_table_here", fallback_csv=str(tmp_path / "fallback"))
    assert out.count() == 4
    with pytest.raises(ValueError):
        files.read_table(spark, "no_such_table_here")


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame(ROWS[:2], SCHEMA)
    b = spark.createDataFrame(ROWS[1:], SCHEMA).select("price", "id", "name")
    assert files.union_batches([a, b]).count() == 5


def test_partitioned_write_splits_hot_key(spark, tmp_path):
    df = spark.range(0, 2000).select(F.when(F.col("id") < 1500, F.lit("HOT")).otherwise(
        F.format_string("K%d", F.col("id") % 5)).alias("symbol"), "id")
    files.write_partitioned(df, str(tmp_path / "p"), ["symbol"], slices=8)
    hot = list((tmp_path / "p" / "symbol=HOT").glob("*.parquet"))
    assert len(hot) > 1
    back = spark.read.parquet(str(tmp_path / "p"))
    assert back.count() == 2000 and back.where("symbol = 'HOT'").count() == 1500


def test_flatten_quotes_nulls_and_errors(spark):
    # Made-up quote documents for the test: one good day, one error document.
    good = {"chart": {"result": [{"meta": {"symbol": "X"}, "timestamp": [60, 120, 180],
                                  "indicators": {"quote": [{"open": [1.0, None, 3.0],
                                                            "high": [1.5, None, 3.5],
                                                            "low": [0.5, None, 2.5],
                                                            "close": [1.2, None, 3.1],
                                                            "volume": [10, None, None]}]}}],
                      "error": None}}
    bad = {"chart": {"result": None, "error": {"code": "Not Found", "description": "none"}}}
    payloads = spark.createDataFrame(
        [("X", json.dumps(good)), ("Y", json.dumps(bad))], "symbol string, payload string"
    ).withColumn("fetched_at", F.expr("TIMESTAMP_NTZ '2024-01-02 10:00:00'"))
    rows = flatten_quotes(payloads).orderBy("ts").collect()
    assert [(r.symbol, str(r.ts), r.close, r.volume) for r in rows] == [
        ("X", "1970-01-01 00:01:00", 1.2, 10), ("X", "1970-01-01 00:03:00", 3.1, 0)]


def test_flatten_quotes_daily_layout(spark):
    # Made-up daily document for the test.
    doc = {"chart": {"result": [{"timestamp": [86400, 172800],
                                 "indicators": {"quote": [{"open": [1.0, 2.0], "high": [1.0, 2.0],
                                                           "low": [1.0, 2.0], "close": [1.0, 2.0],
                                                           "volume": [None, 7]}]}}]}}
    payloads = spark.createDataFrame([("X", json.dumps(doc))], "symbol string, payload string")
    rows = flatten_quotes(payloads, carry=("symbol",), daily=True).orderBy("date").collect()
    assert [(str(r.date), r.volume) for r in rows] == [("1970-01-02", None), ("1970-01-03", 7)]


def test_csv_keeps_outer_spaces_and_line_breaks(spark, tmp_path):
    rows = [(" a ", "one\ntwo"), ("b", 'say "x", y')]
    files.write_csv(spark.createDataFrame(rows, "k string, v string"), str(tmp_path / "out"))
    assert sorted(map(tuple, files.read_csv(spark, str(tmp_path / "out")).collect())) == sorted(rows)


def test_csv_without_line_breaks_in_cells_is_split(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text("a,b\n" + "".join(f"{k},x{k}\n" for k in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        for df in (files.read_csv(spark, str(path), multi_line=False), files.read_auto(spark, str(path), multi_line=False),
                   files.read_table(spark, "no_such_table_here", fallback_csv=str(path), multi_line=False)):
            assert df.rdd.getNumPartitions() > 1 and df.distinct().count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_read_table_keeps_null_and_empty_text_apart(spark, tmp_path):
    rows = [(None, 1), ("", None), (" a ", 2), ('q"\nx, y', 3), (" ", 4)]
    df = spark.createDataFrame(rows, "a string, b long")
    files.write_csv(df, str(tmp_path / "out"))
    found = files.read_table(spark, "no_such_table_here", str(tmp_path / "out"), schema=df.schema)
    assert found.schema == df.schema and sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, rows))
