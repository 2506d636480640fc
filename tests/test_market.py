"""Daily-bar job: stages against equivalent SQL, edge cases of the derived columns and checks."""

from __future__ import annotations

import pytest

BARS = "symbol string, date string, open string, high string, low string, close string, volume string"


def test_repairs_leave_valid_bars(spark):
    from finloom.operators import repair
    df = spark.createDataFrame([(9.0, 11.0, 12.0), (5.0, 1.0, 0.5)], "high double, low double, close double")
    log = []
    fixed = repair.repair_close(repair.repair_high_low(df, log), log).collect()
    assert [(r.high, r.low, r.close) for r in fixed] == [(11.0, 9.0, 11.0), (5.0, 1.0, 1.0)]
    signed = repair.split_signed(spark.createDataFrame([(-1.5,), (0.0,), (2.0,)], "chg double"), log)
    rows = [(r.is_positive_chg, r.positive_value_chg, r.neg_value_chg) for r in signed.collect()]
    assert rows == [(0, 0.0, 1.5), (1, 0.0, 0.0), (1, 2.0, 0.0)]
