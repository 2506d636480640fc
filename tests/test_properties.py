"""Property tests: masking keeps length and is idempotent, dedup is idempotent, splits are stable."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from finloom.functions.columns import mask_half
from finloom.operators import features as feat
from finloom.operators.clean import dedup_exact

TEXT = st.one_of(st.none(), st.text(max_size=30))


@settings(max_examples=15, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_mask_keeps_length_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(F.col("v"), mask_half(F.col("v")).alias("m"))
    rows = once.select("v", "m", mask_half(F.col("m")).alias("mm")).collect()
    for r in rows:
        if r.v is None:
            assert r.m is None
            continue
        assert len(r.m) == len(r.v) and r.mm == r.m
        keep = len(r.v) // 2
        assert r.m[:keep] == r.v[:keep] and set(r.m[keep:]) <= {"*"}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), TEXT), min_size=1, max_size=40))
def test_dedup_is_idempotent_and_keeps_distinct(spark, rows):
    df = spark.createDataFrame(rows, "k int, v string")
    once = dedup_exact(df)
    assert once.count() == len(set(rows))
    assert dedup_exact(once).exceptAll(once).isEmpty()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.text(max_size=5), st.text(max_size=8)), min_size=1, max_size=50))
def test_split_depends_only_on_key(spark, keys):
    df = spark.createDataFrame(keys, "symbol string, order_id string")
    a = df.select("symbol", "order_id", feat.split_assignment().alias("s"))
    b = df.repartition(3).select("symbol", "order_id", feat.split_assignment().alias("s"))
    assert a.distinct().exceptAll(b.distinct()).isEmpty()
    per_key = a.groupBy("symbol", "order_id").agg(F.countDistinct("s").alias("n"))
    assert per_key.where("n > 1").count() == 0
