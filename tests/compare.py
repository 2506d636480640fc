"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import pandas as pd


def canon(value, digits: int = 9):
    if value is None:
        return "NULL"
    if isinstance(value, float):
        if math.isnan(value):
            return "NULL"
        if value == 0:
            return "0"
        return f"{value:.{digits}g}"
    if isinstance(value, Decimal):
        return canon(float(value), digits)
    if isinstance(value, (pd.Timestamp, datetime.datetime)):
        return pd.Timestamp(value).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, int):
        return str(value)
    if value is pd.NaT:
        return "NULL"
    return str(value)


def _rows(records, digits):
    return sorted(tuple(canon(v, digits) for v in r) for r in records)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return names, rows


def assert_same(df, con, sql, digits: int = 9, check_names: bool = True):
    names, expected = duck_rows(con, sql)
    got = spark_rows(df)
    if check_names:
        assert df.columns == names, (df.columns, names)
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = _rows(got, digits), _rows(expected, digits)
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]
